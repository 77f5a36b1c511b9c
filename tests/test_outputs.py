"""Jobs that write tables: reruns replace their output instead of adding to it."""

from __future__ import annotations

import os

from keystamp.plans import history_jobs, output_jobs
from keystamp.sources.sinks import latest_version_path, read_table


def test_backfill_rerun_replaces_tables(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    first = output_jobs.backfill(spark, folder, workdir).collect()
    second = output_jobs.backfill(spark, folder, workdir)
    assert second.count() == len(first)
    assert sorted(second.collect()) == sorted(first)
    assert second.select("seq").distinct().count() == len(first)
    for table in ("quarantine", "alerts", "keyed"):
        assert read_table(spark, f"{workdir}/{table}").count() > 0
        assert latest_version_path(spark, f"{workdir}/{table}").endswith("_v000002")
    alerts = read_table(spark, f"{workdir}/alerts")
    assert alerts.select("seq").distinct().count() == alerts.count()


def test_snapshot_merge_rerun_is_unchanged(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    first = sorted(history_jobs.upsert_snapshot(spark, folder, workdir).collect())
    second = sorted(history_jobs.upsert_snapshot(spark, folder, workdir).collect())
    assert first == second
    assert len({r.id for r in first}) == len(first)


def test_split_and_export_write_every_record_once(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    first = output_jobs.split_by_kind(spark, folder, f"{workdir}/split").count()
    again = output_jobs.split_by_kind(spark, folder, f"{workdir}/split").count()
    written = read_table(spark, f"{workdir}/split/core").count() + read_table(spark, f"{workdir}/split/lookup").count()
    assert first == again == written
    rows = output_jobs.export_json(spark, folder, f"{workdir}/export")
    lines = spark.read.text(latest_version_path(spark, f"{workdir}/export/export"))
    assert lines.count() == rows.count()
    import json

    keys = {tuple(sorted(json.loads(r.value))) for r in lines.limit(50).collect()}
    assert keys == {("can_dance", "color", "current_serial", "id", "timestamp")}
