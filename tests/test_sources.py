"""Reader rules for the raw files, on small files the tests write themselves."""

import json

import pytest
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from paddock.sources import readers as R
from paddock.sources import sinks as K

SMALL = StructType(
    [StructField("a", IntegerType()), StructField("b", StringType()), StructField("c", FloatType())]
)


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_csv_binds_by_position_pads_and_cuts(spark, tmp_path):
    f = _write(tmp_path / "x.csv", "wrong,names,here\n1,one,1.5\n2,two\n3,three,3.5,extra\n")
    rows = sorted(R.scan_csv(spark, f, SMALL).collect())
    assert [tuple(r) for r in rows] == [(1, "one", 1.5), (2, "two", None), (3, "three", 3.5)]


def test_text_null_marker_is_null_in_numbers_and_literal_in_text(spark, tmp_path):
    f = _write(tmp_path / "x.csv", "a,b,c\n\\N,\\N,2.0\n")
    r = R.scan_csv(spark, f, SMALL).first()
    assert (r.a, r.b, r.c) == (None, "\\N", 2.0)


def test_header_drops_first_line_of_every_file(spark, tmp_path):
    _write(tmp_path / "f" / "one.csv", "1,a,1.0\n2,b,2.0\n")
    _write(tmp_path / "f" / "two.csv", "3,c,3.0\n4,d,4.0\n")
    assert R.scan_csv_folder(spark, str(tmp_path / "f"), SMALL, header=True).count() == 2
    assert R.scan_csv_folder(spark, str(tmp_path / "f"), SMALL, header=False).count() == 4


def test_folder_reads_nested_delivery_folders(spark, tmp_path):
    _write(tmp_path / "f" / "day1" / "part.csv", "a,b,c\n1,a,1.0\n")
    _write(tmp_path / "f" / "day2" / "part.csv", "a,b,c\n2,b,2.0\n")
    got = sorted(r.a for r in R.scan_csv_folder(spark, str(tmp_path / "f"), SMALL).collect())
    assert got == [1, 2]


def test_json_names_are_case_sensitive_and_bad_values_are_null(spark, tmp_path):
    lines = [
        json.dumps({"a": 1, "B": "upper", "c": 1.5}),
        json.dumps({"a": "text", "b": "ok", "c": "2.5"}),
        "{broken",  # a deliberately truncated record, made up for the test
    ]
    f = _write(tmp_path / "x.json", "\n".join(lines) + "\n")
    rows = [tuple(r) for r in R.scan_json(spark, f, SMALL).collect()]
    assert (1, None, 1.5) in rows  # key 'B' does not bind to 'b'
    assert (None, "ok", None) in rows  # text in INT and a quoted number in FLOAT are NULL
    assert (None, None, None) in rows  # a broken line is an all-NULL row
    assert len(rows) == 3


def test_multiline_document_gives_one_row_per_element(spark, tmp_path):
    doc = "[\n" + ",\n".join(json.dumps({"a": i, "b": str(i), "c": i / 2}) for i in range(5)) + "\n]"
    f = _write(tmp_path / "doc.json", doc)
    assert sorted(r.a for r in R.scan_json_multiline(spark, f, SMALL).collect()) == [0, 1, 2, 3, 4]


def test_document_with_a_line_for_each_object_is_read_by_many_tasks(spark, tmp_path):
    # Made-up rows: brackets, quotes and commas inside texts, a nested object and a value of the wrong type.
    texts = ["], [", '"},{"', "\\", "é, ", "{"]
    rows = [{"a": i, "b": texts[i % 5], "c": "no number" if i == 3 else i / 2, "d": {"x": i}} for i in range(5000)]
    lines = [json.dumps(r) for r in rows]
    layouts = {"before": "[\n" + "\n,".join(lines) + "\n]\n", "after": "[" + ",\n".join(lines) + "]"}
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "32k")
    try:
        for name, document in layouts.items():
            back = R.scan_json_multiline(spark, _write(tmp_path / f"{name}.json", document), SMALL)
            assert back.rdd.getNumPartitions() > 4
            assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [(r["a"], r["b"], None if r["a"] == 3 else r["c"]) for r in rows]
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize(
    "document",
    [
        '[\n{"a": 1,\n"b": "x"\n}, {\n"a": 2}]',
        '[{"a": 1}, {"a": 2}]',
        '[\n{"a": 1, "d": [\n{"a": 5},\n{"a": 6}\n]},\n{"a": 2}\n]',
        '{"a": 1}\n{"a": 2}',
        '[\n{"a": 1}\n{"a": 2}\n]',  # a missing comma, made up for the test
        '[\n{"a": 1},\n{"a": 2}',  # a document cut off, made up for the test
        '[\n{"a": 1},\n{"a": \n]',  # a broken element, made up for the test
        '[\n{"a": 1},\nnull,\n{"a": 2}\n]',
        "[\n]",
        "[]",
        "",
        '\n\n[\n\n{"a": 1}\n\n,\n{}\n]\n\n',
    ],
)
def test_every_layout_of_a_document_gives_the_rows_of_the_plain_reader(spark, tmp_path, document):
    f = _write(tmp_path / "doc.json", document)
    read = lambda df: sorted(map(repr, df.collect()))
    assert read(R.scan_json_multiline(spark, f, SMALL)) == read(spark.read.json(f, schema=SMALL, multiLine=True))


def test_json_folder_of_documents(spark, tmp_path):
    for n in range(3):
        _write(tmp_path / "q" / f"sub{n}" / "doc.json", json.dumps([{"a": n, "b": "x", "c": 1.0}, {"a": 10 + n}]))
    assert R.scan_json_folder(spark, str(tmp_path / "q"), SMALL).count() == 6


def test_json_ddl_schema(spark, tmp_path):
    f = _write(tmp_path / "t.json", json.dumps({"id": 5, "name": "Team &amp; Co "}) + "\n")
    r = R.scan_json_ddl(spark, f, "id BIGINT, name STRING").first()
    assert (r.id, r.name) == (5, "Team &amp; Co ")


def test_untyped_csv_keeps_header_as_a_row(spark, tmp_path):
    f = _write(tmp_path / "x.csv", 'id,name\n1,"Comma, inside"\n')
    rows = [tuple(r) for r in R.scan_csv_untyped(spark, f"file://{f}").collect()]
    assert rows == [("id", "name"), ("1", "Comma, inside")]


def test_inferred_csv_types(spark, tmp_path):
    f = _write(tmp_path / "x.csv", "id,lat,name\n1,2.5,Zürich\n2,,Åre\n")
    df = R.scan_csv_inferred(spark, f)
    assert dict(df.dtypes) == {"id": "int", "lat": "double", "name": "string"}
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.5, "Zürich"), (2, None, "Åre")]


@pytest.mark.parametrize("bad", [None, "2021-o3-21", "2021-3-21", "2021-02-30", "21-03-2021"])
def test_file_date_must_be_iso(bad):
    with pytest.raises(ValueError):
        R.validate_file_date(bad)


def test_create_only_write_refuses_existing_path(spark, scratch):
    target = f"{scratch}/t"
    K.write_new(spark.range(3), target)
    with pytest.raises(Exception, match="(?i)already exists"):
        K.write_new(spark.range(10), target)
    assert spark.read.parquet(target).count() == 3


def test_partitioned_overwrite_removes_absent_partitions(spark, scratch):
    target = f"{scratch}/p"
    K.write_partitioned(spark.createDataFrame([(1, 2020), (2, 2021)], "v INT, season INT"), target, ["season"])
    K.write_partitioned(spark.createDataFrame([(3, 2021)], "v INT, season INT"), target, ["season"])
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(3, 2021)]


def test_hot_partition_value_is_spread_over_several_files(spark, scratch):
    from pyspark.sql import functions as F

    # One season holds most rows; with a small advisory partition size it is split.
    rows = spark.range(0, 20000, 1, 8).select(
        F.when(F.col("id") < 16000, F.lit(2020)).otherwise(F.col("id") % 7 + 2000).cast("int").alias("season"),
        F.col("id").alias("v"),
    )
    target = f"{scratch}/hot"
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")
    try:
        K.write_partitioned(rows, target, ["season"])
    finally:
        spark.conf.set(key, before)
    back = spark.read.parquet(target)
    assert back.count() == 20000
    assert sorted(r.v for r in back.collect()) == list(range(20000))
    files = back.select(F.col("season"), F.col("_metadata.file_path").alias("f")).distinct()
    per_season = {r.season: r.n for r in files.groupBy("season").agg(F.count("*").alias("n")).collect()}
    assert per_season[2020] >= 2


def test_many_partition_folders_are_listed_by_few_tasks(spark, scratch):
    sc, target, cores = spark.sparkContext, f"{scratch}/many", spark.sparkContext.defaultParallelism
    K.write_partitioned(spark.range(5 * cores + 40).selectExpr("id AS v", "id AS k"), target, ["k"])
    sc.setJobGroup(target, "listing")
    try:
        back = R.scan_partitioned(spark, target)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(target) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * cores
    assert back.where("v = k").count() == 5 * cores + 40


def test_all_partitions_are_read_without_discovering_them(spark, tmp_path):
    rows = spark.sql("SELECT id AS v, nullif(id % 5, 0) * IF(id % 2 = 0, 1, -1) AS k FROM range(40)")
    for target in (f"{tmp_path}/rows", f"{tmp_path}/k=7/rows"):
        K.write_partitioned(rows, target, ["k"])
        back = R.scan_all_partitions(spark, target, rows.schema, ["k"])
        assert back.dtypes == rows.dtypes
        assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))
        # A filter on the key leaves other files unread, such as this one made up for the test.
        _write(tmp_path / target / "k=1" / "other.parquet", "not Parquet")
        assert R.scan_all_partitions(spark, target, rows.schema, ["k"]).where("k = 3").count() == 4
