"""Payload readers, the fetch operator and the catalogue reader on small made-up inputs."""

from __future__ import annotations

from pyarrow import parquet
from sitetally.sources import payloads as P
from sitetally.sources.catalogue import read_catalogue


def test_data_value_payload_fields_and_positions(spark):
    # made-up payloads for the test
    docs = [
        (1, '{"dataValues": [{"dataElement": "de1", "period": "2024Q2", "orgUnit": "ou1", "categoryOptionCombo": "cc1",'
            ' "value": "12", "followup": false, "created": "2024-07-05T10:11:12.345+0300"},'
            ' {"dataElement": "de2", "value": " 7"}]}'),
        (2, '{"other": []}'),
        (3, "not json"),
    ]
    df = spark.createDataFrame(docs, "batch_id long, payload string")
    rows = P.read_data_values(df, keep=("batch_id",)).orderBy("batch_id", "position").collect()
    assert [(r["batch_id"], r["position"], r["dataElement"], r["value"], r["attributeOptionCombo"]) for r in rows] == [
        (1, 0, "de1", "12", None),
        (1, 1, "de2", " 7", None),
    ]
    assert rows[0]["followup"] is False and rows[0]["created"] == "2024-07-05T10:11:12.345+0300"


def test_metadata_and_org_unit_payloads(spark):
    # made-up payloads for the test
    meta = spark.createDataFrame(
        [("KHIS", '{"dataElements": [{"id": "a", "name": "A"}, {"id": "b", "name": "B", "shortName": "b"}]}')],
        "system string, payload string",
    )
    rows = P.read_metadata(meta, "dataElements", keep=("system",)).orderBy("id").collect()
    assert [(r["id"], r["short_name"]) for r in rows] == [("a", None), ("b", "b")]
    assert P.read_metadata(meta, "categoryOptionCombos").count() == 0
    orgs = spark.createDataFrame(
        [('{"organisationUnits": [{"id": "o1", "name": "Lake Clinic", "code": "Keipsl 10001"}, {"id": "o2", "name": "Ward"}]}',)],
        "payload string",
    )
    rows = P.read_org_units(orgs).orderBy("id").collect()
    assert [(r["id"], r["code"], r["short_name"]) for r in rows] == [("o1", "Keipsl 10001", None), ("o2", None, None)]


def test_catalogue_sheet_keeps_file_order(spark, scratch):
    path = f"{scratch}/catalogue.csv"
    with open(path, "w") as f:
        f.write(" KHIS UID ,Data Element Name,Data Element Code,Program Area,Dataset\n")
        f.write("u2,Second HV01-02,HV01-02,HTS,MOH 731 HTS\n")
        f.write("u1,First HV01-01,,HTS ,MOH 731 HTS\n")
    rows = read_catalogue(spark, path).collect()
    assert [(r["row_order"], r["khis_uid"], r["data_element_code"], r["program_area"]) for r in rows] == [
        (1, "u2", "HV01-02", "HTS"),
        (2, "u1", None, "HTS "),
    ]


def test_jdbc_scan_reads_in_parallel_slices(spark, scratch):
    from sitetally.sources.tables import scan_jdbc

    # an embedded, in-process database in the test's own folder: no server and no port
    url = f"jdbc:derby:{scratch}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(i, f"site{i % 7}", i * 2) for i in range(1, 101)]
    spark.createDataFrame(rows, "id int, siteCode string, v int").write.jdbc(url, "facts", mode="overwrite", properties=props)
    df = scan_jdbc(spark, url, "facts", props, partition_column="id", lower_bound=1, upper_bound=100, num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 100 and df.agg({"v": "sum"}).first()[0] == sum(r[2] for r in rows)


def test_landed_payload_files_read_one_document_each(spark, scratch):
    import os

    # made-up payload files for the test
    os.makedirs(f"{scratch}/landed")
    for i, body in enumerate(['{"dataValues": [{"dataElement": "d1"}]}', '{"dataValues": [\n {"dataElement": "d2"}\n]}']):
        with open(f"{scratch}/landed/p{i}.json", "w") as f:
            f.write(body)
    docs = P.read_landed_payloads(spark, f"{scratch}/landed")
    rows = P.read_data_values(docs).select("dataElement").collect()
    assert sorted(r[0] for r in rows) == ["d1", "d2"]


def test_catalogue_cells_keep_their_text(spark, scratch):
    path = f"{scratch}/sheet.csv"
    with open(path, "w", newline="") as f:
        f.write('Dataset , KHIS UID,Data Element Name,Other\n" a ",007,"two\nlines, ""quoted""",x\n,u2, N ,\n"",u2,N,\n')
    rows = read_catalogue(spark, path).collect()
    assert [tuple(r) for r in rows] == [(1, "007", 'two\nlines, "quoted"', " a "), (2, "u2", " N ", None), (3, "u2", "N", None)]
