from reliachem.sources.result_store import read_csv, read_runs, write_csv, write_runs


def test_writing_a_run_again_replaces_only_that_run(spark, out_dir):
    schema = "run_id long, model string, value double"
    first = spark.createDataFrame([(1, "a", 0.1), (1, "b", 0.2), (2, "a", 0.3), (2, "b", 0.4), (None, "a", 0.5)], schema)
    write_runs(first, f"{out_dir}/store", "run_id", ["model"])
    write_runs(spark.createDataFrame([(2, "a", 9.0), (3, "c", 1.0)], schema), f"{out_dir}/store", "run_id", ["model"])
    stored = read_runs(spark, f"{out_dir}/store", "run_id", like=first)
    assert stored.dtypes == first.dtypes
    assert {tuple(r) for r in stored.collect()} == {(1, "a", 0.1), (1, "b", 0.2), (2, "a", 9.0), (3, "c", 1.0), (None, "a", 0.5)}


def test_exported_csv_reads_back_with_its_types(spark, out_dir):
    rows = spark.createDataFrame([(1, "a,b", 0.25), (2, 'say "x"', None), (3, None, -1e300)], "id long, name string, value double")
    write_csv(rows, f"{out_dir}/csv")
    back = read_csv(spark, f"{out_dir}/csv", schema=rows.schema)
    assert back.dtypes == rows.dtypes
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in rows.collect()}
