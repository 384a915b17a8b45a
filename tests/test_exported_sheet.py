from ledgerline.sources.sheet import SHEET_COLUMNS, read_exported_sheet


def test_records_are_numbered_without_a_shuffle(spark, tmp_path):
    header = ",".join(name for name, _, _ in SHEET_COLUMNS)
    for part, days in enumerate((["2024-01-01", ""], ["2024-01-02"])):  # made-up entries, one without a date
        rows = [f"{day},A,Income,{part},bank,,,,,,false" for day in days]
        (tmp_path / f"part-{part}.csv").write_text("\n".join([header, *rows]) + "\n")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as if the export were large
    try:
        sheet = read_exported_sheet(spark, str(tmp_path))
        plan = sheet._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert sorted((r["src_row"], r["date"].day) for r in sheet.collect()) == [(2, 1), (4, 2)]
    finally:
        spark.conf.set(key, before)
