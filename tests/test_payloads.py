import datetime as dt

from skyledger.sources import payloads as P

PAYLOAD_SCHEMA = "payload_id bigint, station string, year bigint, month bigint, fetched_at timestamp, href string"


def test_decode_keeps_plus_and_stray_percent(spark):
    # made-up download links
    body = "mese%3Bgiorno*%3BPioggia%20mm%3BTemp.%20med%20%C2%B0C%3B%0A1%3B2%3B3.5%3B+9.5%0A%0A1%3B3%3B5%,5%3B-%0A%0A"
    rows = [(1, "Alpha", 2020, None, dt.datetime(2025, 1, 1), "data:text/csv;charset=utf-8," + body),
            (2, "Beta", 2021, 3, dt.datetime(2025, 1, 2), "data:text/csv,giorno*%3BPioggia%20mm")]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    out = P.decode_payloads(df).orderBy("line_index").collect()
    assert [r.line_index for r in out] == [1, 2]
    assert out[0].fields == {"mese": "1", "giorno*": "2", "Pioggia mm": "3.5", "Temp. med °C": "+9.5"}
    assert out[1].fields == {"mese": "1", "giorno*": "3", "Pioggia mm": "5%,5", "Temp. med °C": "-"}
    recs = P.combine_payload_batches(P.decode_payloads(df)).collect()
    assert recs[0].record["anno"] == "2020" and recs[0].record["stazione"] == "Alpha" and "mese" in recs[0].record


def test_pending_years_and_merge(spark, tmp_path):
    options = spark.createDataFrame(
        [("Borgo X", " 2022", True), ("Borgo X", "2023", True), ("Borgo X", "2023", True), ("Borgo X", "----", False),
         ("Borgo X", "2021", False), ("Borgo X", "all", True), ("Pian Y", "2020", True)],
        "station string, year_text string, enabled boolean",
    )
    archive = spark.createDataFrame(
        [(1, "d0/meteo_borgo_x.json", "2022", "[]", dt.datetime(2025, 1, 1))],
        "entry_id bigint, source_file string, entry_key string, entry_json string, landed_at timestamp",
    )
    pending = sorted((r.station, r.year) for r in P.pending_fetch_years(options, archive).collect())
    assert pending == [("Borgo X", 2023), ("Pian Y", 2020)]

    href = "data:text/csv,mese%3Bgiorno*%3BPioggia%20mm%0A1%3B1%3B0%0A1%3B2%3B1"
    payloads = spark.createDataFrame(
        [(10, "Borgo X", 2022, None, dt.datetime(2025, 2, 1), href),
         (11, "Borgo X", 2023, None, dt.datetime(2025, 2, 2), href),
         (11, "Borgo X", 2023, None, dt.datetime(2025, 2, 2), href),
         (12, "Pian Y", 2020, None, dt.datetime(2025, 2, 3), "data:text/csv,mese%3Bgiorno*")],
        PAYLOAD_SCHEMA,
    )
    out_dir = str(tmp_path / "additions")
    added = P.merge_payloads_into_archive(spark, payloads, archive, out_dir).collect()
    assert [(r.station, r.year, r.source_file, r.n_records) for r in added] == [("Borgo X", 2023, "meteo_borgo_x.json", 2)]
    written = spark.read.parquet(out_dir)
    merged = archive.unionByName(written.selectExpr(
        "0L as entry_id", "source_file", "cast(entry_key as string) as entry_key", "entry_json", "landed_at"))
    assert P.new_archive_entries(payloads, merged).count() == 0
    P.merge_payloads_into_archive(spark, payloads, archive, out_dir)
    assert spark.read.parquet(out_dir).count() == 1


def test_merge_can_keep_json_lines(spark, tmp_path):
    archive = spark.createDataFrame(
        [], "entry_id bigint, source_file string, entry_key string, entry_json string, landed_at timestamp")
    href = "data:text/csv,mese%3Bgiorno*%3BPioggia%20mm%0A1%3B1%3B0"
    payloads = spark.createDataFrame([(1, "Pian Y", 2020, None, dt.datetime(2025, 2, 3), href)], PAYLOAD_SCHEMA)
    out = str(tmp_path / "json_additions")
    P.merge_payloads_into_archive(spark, payloads, archive, out, fmt="json")
    written = spark.read.json(out).collect()
    assert len(written) == 1 and written[0].source_file == "meteo_pian_y.json" and written[0].n_records == 1


def test_pending_years_match_plain_python(spark, tables_root):
    import re

    folder = f"{tables_root}/sf0.01"
    options = spark.read.parquet(f"{folder}/year_options.parquet")
    archive = spark.read.parquet(f"{folder}/station_archive.parquet")
    held = set()
    for r in archive.select("source_file", "entry_key").collect():
        m = re.search(r"/meteo_([^/]*)\.json$", r.source_file)
        if m:
            held.add((m.group(1), r.entry_key))
    expected = set()
    for r in options.collect():
        text = r.year_text.strip()
        if r.enabled and re.fullmatch(r"[0-9]+", text):
            slug = r.station.lower().replace(" ", "_")
            if (slug, str(int(text))) not in held:
                expected.add((r.station, int(text)))
    got = {(r.station, r.year) for r in P.pending_fetch_years(options, archive).collect()}
    assert got == expected and got


def test_decode_matches_plain_python(spark, tables_root):
    from urllib.parse import unquote

    df = spark.read.parquet(f"{tables_root}/odd/csv_payloads.parquet")
    expected = []
    for r in df.collect():
        body = unquote(r.href.split(",", 1)[1]) if "," in r.href else None
        if body is None:
            continue
        lines = body.split("\n")
        header = lines[0].split(";")
        data = [line for line in lines[1:] if line]
        for n, line in enumerate(data, start=1):
            cells = line.split(";")
            fields = {}
            for i, name in enumerate(header):
                if name and i < len(cells) and name not in fields:
                    fields[name] = cells[i]
            expected.append((r.payload_id, n, tuple(sorted(fields.items()))))
    got = [(r.payload_id, r.line_index, tuple(sorted(r.fields.items()))) for r in P.decode_payloads(df).collect()]
    assert sorted(got) == sorted(expected) and got
