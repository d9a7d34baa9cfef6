"""Records broken over several lines. All lines are made up, with deliberately corrupted ones."""

from __future__ import annotations

import random

from cutover.plans.convert import read_converted
from cutover.plans.recovery import mend_and_convert, recover_split_records

SCHEMA = "file_name string, chunk_no int, line_no int, line_text string"


def field_count(text: str) -> int | None:
    """Fields of a line, or None if its quotes don't balance."""
    outside = text.split('"')[::2]
    return None if text.count('"') % 2 else 1 + sum(part.count(",") for part in outside)


def plain_search(texts: list[str]) -> list[tuple[int, int, str]]:
    """Tries every start and every number of lines, one at a time."""
    texts = [t.removesuffix("\r") for t in texts]
    fields, found, at = field_count(texts[0]), [], 1
    bad = [n > 0 and t != "" and field_count(t) != fields for n, t in enumerate(texts)]
    while at < len(texts):
        end = at + 1
        while bad[at] and end < len(texts) and bad[end]:
            end += 1
            if field_count("".join(texts[at:end])) == fields:
                found.append((at + 1, end, "".join(texts[at:end])))
                at = end - 1
                break
        at += 1
    return found


def test_mended_records_are_loaded_once(spark, sf0001, work):
    name = "20230103_risk_master_source_file_nm.csv"
    texts = ["risk_id,active,create_time,status,risk_dmn", "1,YES,2020-01-01,5,7", '2,"YE\r', 'S",2020-01-02,5,7|8', "", "3,YES"]
    other = ["risk_id,active,create_time,status,risk_dmn", "4,YES,2020-01-01,5,7"]
    rows = [(name, 0, n, t) for n, t in enumerate(texts, 1)] + [(name.replace("0103", "0104"), 0, n, t) for n, t in enumerate(other, 1)]
    sheet = spark.read.parquet(f"{sf0001}/mapping_rules.parquet")
    out = f"{work}/mended"
    for _ in range(2):
        assert mend_and_convert(spark.createDataFrame(rows, SCHEMA), sheet, out) == {"risk_master": {}}
    columns = ["risk_id", "risk_dmn_cd", "system_id", "load_dt", "active_ind", "created_dt", "status_cd", "publn_id"]
    got = read_converted(spark, f"{out}/converted/risk_master", columns).select("run_date", "risk_id", "risk_dmn_cd", "active_ind", "created_dt")
    assert sorted(map(tuple, got.collect())) == [
        ("20230103", "1", "7", "Y", "2020-01-01"), ("20230103", "2", "7", "Y", "2020-01-02"), ("20230103", "2", "8", "Y", "2020-01-02"),
    ]
    assert [r.line_text for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["3,YES"]


def test_extract_files_equal_a_plain_search(spark, odd):
    got = sorted(tuple(r) for r in recover_split_records(spark, odd).collect())
    pieces = {}
    for r in spark.read.parquet(f"{odd}/extract_lines.parquet").orderBy("line_no").collect():
        pieces.setdefault((r.file_name, r.chunk_no), []).append(r.line_text)
    assert got == sorted((*piece, *record) for piece, texts in pieces.items() for record in plain_search(texts))
