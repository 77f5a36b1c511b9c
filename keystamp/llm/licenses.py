"""Licence detection with ordered signature rules.

A text becomes a line of words: A-Z lower-cased, everything else in ASCII but
letters and digits turned into gaps.  Rules are patterns over such lines.  A
rule is tried only on texts that hold its keyword, alone or with a version
attached ("gplv3").  Detections that lie inside
one of the same or a higher priority are dropped, so "released under the mit
license" leaves one detection and not three.

Only built-in column functions run here.  Null and empty texts have no words
and no detections.  Rows equal in id and text get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, keyword, and the licence's names as patterns over words.
LICENSES = (
    ("mit", "mit", "mit(?: x11)?"),
    ("mit", "expat", "expat(?: x11)?"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2", "gnu", "gnu general public license(?: as published by the free software foundation)?(?: either)? v(?:ersion )?2"),
    ("gpl-3", "gnu", "gnu general public license(?: as published by the free software foundation)?(?: either)? v(?:ersion )?3"),
    ("lgpl-2.1", "lesser", "gnu lesser general public license(?: version)? 2 1"),
    ("lgpl-3", "lesser", "gnu lesser general public license(?: version)? 3"),
    ("lgpl-2", "lgpl", "(?:gnu )?lgpl ?v?2(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("agpl-3", "affero", "gnu affero general public license(?: version)?(?: 3)?"),
    ("agpl-3", "agpl", "agpl ?v?3?(?: 0)?"),
    ("fdl", "documentation", "gnu free documentation license"),
    ("bsd-2", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsd-4", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd-0", "0bsd", "0bsd"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: v| version)? ?1 1"),
    ("mpl-2", "mozilla", "mozilla public license(?: v| version)? ?2(?: 0)?"),
    ("mpl-1.1", "mpl", "mpl ?v?1 1"),
    ("mpl-2", "mpl", "mpl ?v?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public license(?: v| version)? ?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public license(?: v| version)? ?2(?: 0)?"),
    ("epl-1", "epl", "epl ?v?1(?: 0)?"),
    ("epl-2", "epl", "epl ?v?2(?: 0)?"),
    ("cddl-1", "distribution", "common development and distribution license"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost software license(?: version 1 0)?"),
    ("artistic-2", "artistic", "artistic license(?: version)?(?: 2(?: 0)?)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by(?: [1-4] [0-9])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [0-9])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [0-9])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [0-9])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [0-9])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [0-9])?"),
    ("cc-by", "commons", "creative commons attribution(?: [1-4] [0-9])?"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [1-4] [0-9])?"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial(?: [1-4] [0-9])?"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("psf-2", "python", "python software foundation license(?: version)?(?: 2)?"),
    ("eupl-1.2", "eupl", "eupl(?: v| version)? ?1 2"),
    ("odbl-1", "database", "open (?:data commons open )?database license"),
    ("public-domain", "domain", "public domain"),
)

# Label, keyword, and a sentence that only this licence's own text or notice holds.
# The fuller sentence of two that begin alike is the more specific licence.
BODIES = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit-0", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .{1,300} to permit persons to whom the software is furnished to do so the software is provided"),
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("bsd-0", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software"),
    ("bsd-2", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse", "redistribution and use in source and binary forms with or without modification are permitted .{1,900} neither the name of .{1,200} used to endorse or promote products"),
    ("bsd-4", "advertising", "redistribution and use in source and binary forms with or without modification are permitted .{1,900} all advertising materials mentioning features or use of this software must display"),
    ("apache-2", "apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance"),
    ("gpl-2", "gnu", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "gnu", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3"),
    ("lgpl-2.1", "lesser", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3", "lesser", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3"),
    ("agpl-3", "affero", "redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("fdl", "documentation", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2", "eclipse", "made available under the terms of the eclipse public license 2 0"),
    ("epl-1", "eclipse", "made available under the terms of the eclipse public license v1 0"),
    ("cddl-1", "distribution", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("artistic-2", "artistic", "this is free software .{0,80}under the terms of the artistic license 2 0"),
    ("ofl-1.1", "font", "this font software is licensed under the sil open font license version 1 1"),
    ("cc0-1", "extent", "to the extent possible under law .{1,200} has waived all copyright and related or neighboring rights"),
    ("ms-pl", "accept", "this license governs use of the accompanying software if you use the software you accept this license"),
    ("openssl", "openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("postgresql", "agreement", "for any purpose without fee and without a written agreement is hereby granted provided that the above copyright notice"),
    ("x11", "consortium", "except as contained in this notice the name of the x consortium shall not be used in advertising"),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
    ("beerware", "beer", "as long as you retain this notice you can do whatever you want with this stuff .{1,120} you can buy me a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
)

# Priority (lower goes first), confidence, and the pattern around a name.
FORMS = (
    (1, 1.0, "spdx license identifier {name}(?: only| or later)?"),
    (2, 0.95, "(?:licensed|released|distributed|published|available) (?:to you )?under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?"),
    (2, 0.9, "subject to (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?"),
    (3, 0.8, "(?:the )?{name} (?:public )?licen[sc]e(?: agreement)?"),
    (3, 0.7, "licen[sc]e(?: is)? {name}"),
)
PRIORITIES = sorted({p for p, _, _ in FORMS})


def line_of_words(text: Column) -> Column:
    """The words of a text, each with a space on either side (none: a space).

    ``lower`` also changes letters beyond ASCII, which moves no word boundary.
    """
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(F.lower(text), F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")))


def spaces(line: Column) -> Column:
    return (F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit("")))).cast("long")


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def signature_rules(spark: SparkSession) -> DataFrame:
    """Every form of every licence name, and the licences' own sentences: (keyword, label, priority, confidence, pattern)."""
    rows = [
        (keyword, label, priority, confidence, _whole_words(form.format(name=f"(?:{name})")))
        for label, keyword, name in LICENSES
        for priority, confidence, form in FORMS
    ]
    rows += [(keyword, label, 1, 0.9, _whole_words(body)) for label, keyword, body in BODIES]
    return spark.createDataFrame(rows, "keyword string, label string, priority int, confidence double, pattern string")


def phrase_places(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) -> (id, text_key, line, n_words, n_base, first_word,
    last_word, base_labels): where the fixed phrases stand."""
    phrases = F.lit(_whole_words("|".join(PHRASES)))
    hits, gaps = F.col("hits"), F.col("gaps")
    none = F.array().cast("array<string>")
    found = (
        docs.select("id", F.xxhash64("text").alias("text_key"), line_of_words(F.coalesce("text", F.lit(""))).alias("line"))
        .withColumn("hits", F.when(F.col("line").rlike(_whole_words("|".join(PHRASES))), F.regexp_extract_all("line", phrases, F.lit(0))))
        .withColumn("gaps", F.when(hits.isNotNull(), F.split("line", _whole_words("|".join(PHRASES)), -1)))
    )
    n_words = spaces(F.col("line")) - 1
    labels = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    # Words from the start of the last phrase to the end of the line.
    tail = spaces(F.element_at(gaps, -1)) + spaces(F.element_at(hits, -1))
    return found.select(
        "id",
        "text_key",
        "line",
        n_words.alias("n_words"),
        F.when(hits.isNull(), 0).otherwise(F.size(hits)).cast("long").alias("n_base"),
        (spaces(F.element_at(gaps, 1)) - 1).alias("first_word"),
        (n_words - tail).alias("last_word"),
        F.coalesce(F.array_sort(F.array_distinct(F.transform(hits, lambda h: labels[h]))), none).alias("base_labels"),
    )


def signature_labels(lines: DataFrame) -> DataFrame:
    """``lines`` (id, text_key, line) -> (id, text_key, found, score) of the
    lines with detections: labels that stand, and the best confidence."""
    rules = signature_rules(lines.sparkSession)
    # A version may be attached to a keyword.  In this order "cc0" comes before "cc".
    keywords = sorted({k for _, k, _ in LICENSES + BODIES}, reverse=True)
    gate = f"(?<= )(?:{'|'.join(keywords)})(?=v?[0-9]* )"
    mention = _whole_words("licen[sc]e[ds]?|spdx|under|subject|permission|permitted|software|notice|fuck")
    tried = (
        lines.where(F.col("line").rlike(mention) & F.col("line").rlike(gate))
        .withColumn("keyword", F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(gate), F.lit(0)))))
        # The rule table is built above: its size is fixed.
        .join(F.broadcast(rules), "keyword")
        .where(F.expr("line rlike pattern"))
    )
    pairs = F.arrays_zip(F.expr("regexp_extract_all(line, pattern, 0)").alias("hit"), F.expr("split(line, pattern, -1)").alias("gap"))
    row = ["id", "text_key"]
    in_order = Window.partitionBy(*row, "pattern").orderBy("nth")
    places = (
        tried.select(*row, "label", "priority", "confidence", "pattern", F.posexplode(pairs).alias("nth", "m"))
        .where("m.hit is not null")
        .select(*row, "label", "priority", "confidence", "pattern", "nth", spaces(F.col("m.gap")).alias("gap"), spaces(F.col("m.hit")).alias("inner"))
        .distinct()  # repeated rows would count their gaps twice
        .withColumn("stop", F.sum(F.col("gap") + F.col("inner")).over(in_order))
        .withColumn("start", F.col("stop") - F.col("inner"))
    )
    # Whatever contains a detection comes before it in this order.
    outer = (
        Window.partitionBy(*row)
        .orderBy("start", F.desc("stop"), "priority", F.desc("confidence"), "pattern")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = F.lit(False)
    for p in PRIORITIES:
        reach = F.max(F.when(F.col("priority") <= p, F.col("stop"))).over(outer)
        inside = inside | ((F.col("priority") == p) & (F.coalesce(reach, F.lit(-1)) >= F.col("stop")))
    return (
        places.withColumn("inside", inside)
        .where("not inside")
        .groupBy(*row)
        .agg(F.collect_set("label").alias("found"), F.max("confidence").alias("score"))
    )


def detect_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) -> one row each with the phrase places, all labels
    and a score: 1 for a fixed phrase, else the best detection's confidence."""
    base = phrase_places(docs)
    more = signature_labels(base.select("id", "text_key", "line")).select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key"), "found", "score"
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    none = F.array().cast("array<string>")
    return (
        base.drop("line")
        .join(more, same, "left")
        .withColumn("labels", F.array_sort(F.array_union("base_labels", F.coalesce("found", none))))
        .withColumn("score", F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))))
        .drop("_id", "_key", "found", "text_key")
    )
