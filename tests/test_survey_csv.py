"""CSV member parsing: quoting, header order, BOM, CRLF, blank lines, NULLs, typing."""

import io

from paylens.sources import survey_csv

COLS = "work_year,experience_level,employment_type,job_title,salary,salary_currency,salary_in_usd," \
    "employee_residence,remote_ratio,company_location,company_size"


def parse(text: bytes, aid=7):
    return list(survey_csv.parse_member(aid, io.BytesIO(text)))


def valid(rows):
    return [r for r in rows if r[0] == "row"]


def bad(rows):
    return [r for r in rows if r[0] == "bad"]


def test_quotes_commas_and_empty_fields():
    text = (COLS + '\n2024,SE,FT,"x ""y"", z",100,USD,,US,0,US,\n').encode()
    (row,) = valid(parse(text))
    assert row[1:3] == (7, 2)
    assert row[6] == 'x "y", z'
    assert row[9] is None and row[13] is None


def test_na_title_stays_text_and_big_numbers_are_bigint():
    text = (COLS + "\n2024,SE,FT,NA,3000000000,USD,3000000000,US,0,US,M\n").encode()
    (row,) = valid(parse(text))
    assert row[6] == "NA" and row[7] == 3000000000 and row[9] == 3000000000


def test_header_order_bom_crlf_and_blank_lines():
    header = "company_size,job_title,experience_level,salary_in_usd,work_year,company_location," \
        "employment_type,remote_ratio,salary_currency,employee_residence,salary"
    text = ("﻿" + header + "\r\n\r\nL,Data Lead,EX,250000,2022,DE,FT,100,EUR,DE,230000\r\n").encode()
    (row,) = valid(parse(text))
    assert row[2] == 3
    assert row[3:] == (2022, "EX", "FT", "Data Lead", 230000, "EUR", 250000, "DE", 100, "DE", "L", None, None)


def test_invalid_numbers_and_field_counts_are_quarantined():
    text = (
        COLS
        + "\n2024,SE,FT,A,100,USD,n/a,US,0,US,M"
        + "\n2024,SE,FT,B,100,USD,100,US,0,US"
        + "\n2024,SE,FT,C,100,USD,100,US,0,US,M,extra"
        + "\n99999999999,SE,FT,D,100,USD,100,US,0,US,M"
        + "\n2024,SE,FT,E,+100,USD,100,US,0,US,M"
        + "\n2024,SE,FT,F,100,USD,-5,US,0,US,M\n"
    ).encode()
    rows = parse(text)
    assert [r[2] for r in bad(rows)] == [2, 3, 4, 5, 6]
    assert bad(rows)[0][-2] == "2024,SE,FT,A,100,USD,n/a,US,0,US,M"
    assert all(r[-1] for r in bad(rows))
    (ok,) = valid(rows)
    assert ok[2] == 7 and ok[9] == -5


def test_repeated_rows_stay():
    line = "2024,SE,FT,A,100,USD,100,US,0,US,M"
    rows = valid(parse((COLS + "\n" + line + "\n" + line + "\n").encode()))
    assert [r[2] for r in rows] == [2, 3]


def test_text_is_kept_exactly():
    long = "x" * 200_000
    text = COLS + f'\n2024,SE,FT,"Data\nEngineer\r\nII",1,USD,1,US,0,US,M\r\n2024,SE,FT,a\rb,1,USD,1,US,0,US,M\n2024,SE,FT,{long},1,USD,1,US,0,US,M'
    rows = parse(text.encode())
    assert [(r[2], r[6]) for r in valid(rows)] == [(2, "Data\nEngineer\r\nII"), (5, "a\rb"), (6, long)] and len(rows) == 3


def test_long_numbers_and_invalid_bytes_spoil_only_their_row():
    row = "\n2024,SE,FT,A,{},USD,1,US,0,US,M"
    text = (COLS + row.format("9" * 5000) + row.format("0" * 30 + "7") + row.format("-0")).encode() + b"\n2024,SE,FT,\xff,1,USD,1,US,0,US,M"
    rows = parse(text + row.format(5).encode())
    assert [r[2] for r in bad(rows)] == [2, 5]
    assert [r[7] for r in valid(rows)] == [7, 0, 5]
