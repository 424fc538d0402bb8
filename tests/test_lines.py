"""Tests for raw line parsing. All lines, including the malformed ones, are synthetic."""

from __future__ import annotations

from tests.support import assert_rows_equal, create_df
from tidewatch.functions.urls import extract_page_path
from tidewatch.sources.lines import REQUEST_LINE, SHOP_LINE


def create_lines_df(spark, lines):
    return create_df(spark, "line string", [(line,) for line in lines])


def test_parses_valid_shop_lines(spark):
    events = {
        "101,7,3,pv,1558430842": (101, 7, 3, "pv", 1558430842),
        "+1,007,-3,,0,extra,": (1, 7, -3, "", 0),
        "-9223372036854775808,2,2147483647, PV,4102444799": (
            -(2**63),
            2,
            2**31 - 1,
            " PV",
            4102444799,
        ),
    }
    assert_rows_equal(
        SHOP_LINE.accepted(create_lines_df(spark, events)), events.values()
    )


def test_rejects_invalid_shop_lines_with_first_validation_error(spark):
    reasons = {
        None: "empty",
        "": "empty",
        " ": "too_few_fields",
        "x,2,3,pv,,,": "too_few_fields",
        "user,item,category,behavior,time": "bad_number",
        "1, 2,3,pv,5": "bad_number",
        "1,2,2147483648,pv,5": "bad_number",
        "1,2,3,pv,,5": "bad_time",
        "1,2,3,pv,5.0": "bad_time",
        "1,2,3,pv,-1": "bad_time",
        "1,2,3,pv,1558430842000": "bad_time",
        "1,2,3,pv,99999999999999999999": "bad_time",
    }
    assert_rows_equal(
        SHOP_LINE.rejected(create_lines_df(spark, reasons)), reasons.items()
    )


def test_log_parsing_preserves_text_and_ignores_timezone(spark):
    requests = {
        "10.0.0.1 - - 21/05/2019:09:27:22 +0800 GET /a?q=%20 200": (
            "10.0.0.1",
            "-",
            1558430842,
            "GET",
            "/a?q=%20",
        ),
        "::1 - u7 1/1/1970:0:0:5 z get /A ": ("::1", "u7", 5, "get", "/A"),
        " -  29/2/1972:0:0:0    x": ("", "", 68169600, "", ""),
    }
    assert_rows_equal(
        REQUEST_LINE.accepted(create_lines_df(spark, requests)), requests.values()
    )


def test_rejects_invalid_log_lines_with_first_validation_error(spark):
    timestamps = [
        "21/May/2019:09:27:22",
        "30/2/2020:0:0:0",
        "1/13/2020:0:0:0",
        "0/1/2020:0:0:0",
        "1/1/2020:24:0:0",
    ]
    timestamps += [
        "1/1/2020:0:60:0",
        "1/1/2020:0:0:60",
        "1/1/2020:0:0",
        "001/1/2020:0:0:0",
        "1/1/2100:0:0:0",
        "-",
    ]
    reasons = {
        f"ip - - {timestamp} +0000 GET /": "bad_time" for timestamp in timestamps
    }
    reasons |= {
        "": "empty",
        "  ": "too_few_fields",
        "ip - - 1/1/2020:0:0:0 +0000 GET  ": "too_few_fields",
    }
    assert_rows_equal(
        REQUEST_LINE.rejected(create_lines_df(spark, reasons)), reasons.items()
    )


def test_extract_page_path(spark):
    pages = {
        "/a?x=.js": "/a",
        "/A/?x?y": "/A/",
        "/a.json": "/a.json",
        "/a.js\n": "/a.js\n",
    }
    pages |= {"/a.JS?v=1": None, "?x": None}
    assert_rows_equal(
        create_df(spark, "url string", [(url,) for url in pages]).select(
            "url", extract_page_path("url")
        ),
        pages.items(),
    )
