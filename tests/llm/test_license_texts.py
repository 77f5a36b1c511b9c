"""Licence sentences, repeated rows, and the fixed phrases against plain Python."""

from __future__ import annotations

import random
import re

from keystamp.llm import licenses

TEXTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": ["mit"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:": ["bsd-2"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted. 3. Neither the name of the "
    "authors nor others may be used to endorse or promote products": ["bsd-3"],
    "This is free and unencumbered software released into the public domain.": ["unlicense"],
    "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.": ["zlib"],
    "permission is granted": [],
}


def test_sentences_of_licences(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    got = {r.id: r.labels for r in licenses.detect_licenses(rows).collect()}
    assert [got[i] for i in range(len(TEXTS))] == list(TEXTS.values())


def test_repeated_rows_get_the_labels_of_one(spark):
    text = "filler words, released under CC BY SA 4.0 license; filler, released under the CC BY SA license"
    one = spark.createDataFrame([(1, text)], "id long, text string")
    (want,) = licenses.detect_licenses(one).collect()
    got = licenses.detect_licenses(one.union(one).union(one)).collect()
    assert [r.labels for r in got] == [want.labels] * 3 == [["cc-by-sa"]] * 3


def test_phrases_equal_plain_python(spark):
    r = random.Random(6)
    parts = ["under the", "MIT", "license", "Apache License", "version 2", "cc", "by", "nc", "é", "x2", "\n", "apache license version", "2"]
    texts = ["".join(p + r.choice([" ", "-", ", ", "\0"]) for p in r.choices(parts, k=r.randrange(40))) for _ in range(300)]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    got = {x.id: x for x in licenses.detect_licenses(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = word.findall(text.lower())
        at = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        found = got[i]
        assert (found.n_words, found.n_base) == (len(words), len(at))
        assert (found.first_word, found.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert found.base_labels == sorted({label for _, label in at}) and set(found.base_labels) <= set(found.labels)
