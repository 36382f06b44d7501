import pytest
from reliachem.plans import streams as STR
from reliachem.streaming import lookups as SL
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("sf", ["sf_small", "odd_dir"])
def test_lookup_stream_matches_sql(spark, sf, request, out_dir):
    d = request.getfixturevalue(sf)
    assert_matches(STR.lookup_stream_resolution(spark, d, out_dir=out_dir), duck(d), STR.LOOKUP_STREAM_RESOLUTION_SQL)


def test_lookup_stream_reads_a_table_of_several_files(spark, sf_small, out_dir):
    table = spark.read.parquet(f"{sf_small}/id_lookups.parquet")
    table.repartition(3).write.parquet(f"{out_dir}/tables/id_lookups.parquet")
    found = STR.lookup_stream_resolution(spark, f"{out_dir}/tables", out_dir=f"{out_dir}/out")
    assert_matches(found, duck(sf_small), STR.LOOKUP_STREAM_RESOLUTION_SQL)


def test_lookup_stream_restart_neither_loses_nor_doubles(spark, sf_small, tmp_path):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf_small}/id_lookups.parquet")
    ids = table.column("lookup_id").to_pylist()
    half = sorted(ids)[len(ids) // 2]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    (tmp_path / "src").mkdir()
    early = table.filter(pc.less(table.column("lookup_id"), half))
    late = table.filter(pc.greater_equal(table.column("lookup_id"), half))
    pq.write_table(early, f"{src}/part_a.parquet")
    SL.run_stream(spark, src, out, ckpt)
    pq.write_table(late, f"{src}/part_b.parquet")
    resumed = SL.run_stream(spark, src, out, ckpt)
    again = SL.run_stream(spark, src, out, ckpt)
    whole = SL.finish(SL.current_answer_aggregate(spark.read.parquet(f"{sf_small}/id_lookups.parquet")))
    want = sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, resumed.collect())) == want
    assert sorted(map(tuple, again.collect())) == want
