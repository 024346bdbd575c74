"""Tests for payload unwrapping and record type parsing. All malformed inputs are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from closebook.config import EnvelopeSpec
from closebook.functions import parsing
from closebook.functions.event_types import affects_factor, canonical_event_type
from closebook.operators.feed_audit import profile_record_keys, summarize_payloads
from closebook.queries import feeds
from closebook.session import create_local_df
from closebook.sources.feeds import ACTION_FEED, PRICE_FEED
from closebook.sources.payloads import (
    select_valid_records,
    parse_entries,
    select_rejects,
)
from closebook.sources.tables import SECURITY_FEED
from tests import builders as make
from tests.builders import day, create_df, values
from tests.comparison import assert_same_rows, run_partial


def create_payloads_df(spark, feed, *contents):
    return create_df(
        spark,
        SECURITY_FEED,
        [
            make.payload(feed.api_name, day(0), page, payload_id=n)
            for n, page in enumerate(contents)
        ],
    )


def apply_to_texts(spark, function, texts) -> dict:
    texts_df = create_local_df(spark, [(text,) for text in texts], {"text": "string"})
    return dict(texts_df.select("text", function("text")).collect())


@pytest.mark.parametrize(
    ("parser", "accepted", "malformed"),
    [
        (
            parsing.parse_number,
            {"-1.5e3": -1500.0, "+.5": 0.5, "7.": 7.0},
            ["1,250", "7d", "NaN", "Infinity", "1e999", "0x1", "", "1\n"],
        ),
        (
            parsing.parse_integer,
            {
                "12.9": 12,
                "-12.9": -12,
                "1e3": 1000,
                str(2**63 - 1): 2**63 - 1,
                "1e-999999999": 0,
            },
            [str(2**63), "1e30", "x"],
        ),
        (
            lambda text: parsing.parse_decimal(text, "decimal(10,4)"),
            {"0.00005": Decimal("0.0001"), "0e50": 0},
            ["1000000", "999999.99995"],
        ),
        (
            parsing.parse_flag,
            {"YES": True, "t": True, "1": True, "No": False, "0": False},
            ["2", "on", ""],
        ),
        (
            parsing.parse_date,
            dict.fromkeys(["2026-3-9", "2026/03/09", "20260309"], date(2026, 3, 9)),
            [
                "20250631",
                "2026-03",
                "2026-3/9",
                "2026.3.9",
                "202639",
                "2026-03-09T00:00",
                "0000-01-01",
            ],
        ),
        (
            parsing.parse_time,
            {"9:0": "09:00:00", "15:30:5": "15:30:05"},
            ["24:00", "9", "9:60", "9:00:00:00"],
        ),
    ],
)
def test_parsers_accept_valid_formats_and_return_null_otherwise(
    spark, parser, accepted, malformed
):
    assert apply_to_texts(
        spark, parser, [*accepted, *malformed]
    ) == accepted | dict.fromkeys(malformed)


def test_parses_payload_with_very_long_string_and_number(spark):
    record = json.dumps(
        make.price_record(1, day(0), memo="m" * 21_000_000), default=str
    )
    page = f"""[{record.removesuffix("}")}, "digits": {"7" * 2000}}}]"""
    assert values(
        parse_entries(create_payloads_df(spark, PRICE_FEED, page), PRICE_FEED),
        "verdict",
        "close",
    ) == [("good", 5000)]


def test_summarize_payloads_classifies_each_payload_shape(spark):
    cases = {
        '[{"a": 1}, 3, null, [{}], {}]': ("ok", 2, 3, None),
        '{"status": "000", "list": [{}], "data": [{}, {}]}': ("ok", 1, 0, None),
        ' {"status": null, "list": null, "data": []}\n': ("ok", 0, 0, None),
        '{"status": "013", "message": "No data", "list": [{}]}': (
            "refused",
            0,
            0,
            "No data",
        ),
        '{"status": 0, "message": "", "msg": "zero"}': ("refused", 0, 0, "zero"),
        '{"status": ""}': ("refused", 0, 0, "unknown error"),
        **dict.fromkeys(
            ["null", '"[]"', "7", '{"rows": []}', '{"data": "[]"}'],
            ("bad_shape", 0, 0, None),
        ),
        **dict.fromkeys(
            [None, "", "[{}", "[{}][{}]", "[{}],[{}]", "[{}]]", "[NaN]"],
            ("invalid_json", 0, 0, None),
        ),
    }
    summary_df = summarize_payloads(
        create_payloads_df(spark, ACTION_FEED, *cases), ACTION_FEED
    )
    columns = (
        "payload_id",
        "outcome",
        "record_count",
        "dropped_count",
        "refusal_message",
    )
    assert [row[1:] for row in values(summary_df, *columns)] == list(cases.values())


def test_envelope_keys_are_configurable(spark):
    feed = replace(ACTION_FEED, envelope=EnvelopeSpec("rsp_cd", ("OK",), "items"))
    summary_df = summarize_payloads(
        create_payloads_df(
            spark,
            feed,
            {"rsp_cd": "OK", "status": "9", "items": [{"id": 1}]},
            {"rsp_cd": "000"},
        ),
        feed,
    )
    assert values(summary_df, "outcome", "record_count") == [("ok", 1), ("refused", 0)]


def test_field_aliases_and_value_formats_parse_to_same_record(spark):
    canonical = make.price_record(5930, day(7), 70000, volume=1000, turnover=None)
    prices = dict.fromkeys(
        ["open_price", "high_price", "low_price", "close_price"], "　 7e4"
    )
    aliased = {
        "trade_date": "",
        "date": None,
        "trd_dd": 20260309,
        "isu_cd": "005930",
        "mrkt": "KOSPI",
        "vol": "1000.9",
        **prices,
    }
    records_df = select_valid_records(
        parse_entries(
            create_payloads_df(spark, PRICE_FEED, [canonical], {"data": [aliased]}),
            PRICE_FEED,
        ),
        PRICE_FEED,
    )
    assert values(records_df, *PRICE_FEED.columns) == 2 * [
        (day(7), "005930", "KOSPI", "COMMON", *4 * [7e4], 1000, None, None, None)
    ]


def test_rejected_record_lists_all_missing_and_malformed_fields(spark):
    valid_record = make.price_record(1, day(0))
    entries = [
        "not a record",
        {
            **valid_record,
            "symbol": ["000001"],
            "open": " ",
            "open_price": 5,
            "volume": None,
            "low": "",
            "market_cap": "n/a",
        },
        {
            **valid_record,
            "symbol": "[1]",
            "market_code": "true",
            "volume": 0,
            "asset": " ",
        },
        {**valid_record, "Symbol": "000001", "symbol": None, "asset_type": False},
    ]
    rejects_df = select_rejects(
        parse_entries(create_payloads_df(spark, PRICE_FEED, entries), PRICE_FEED)
    )
    assert values(rejects_df, "position", "missing_fields", "malformed_fields") == [
        (1, ["low", "volume"], ["market_cap", "open", "symbol"]),
        (3, ["symbol"], ["asset_type"]),
    ]
    assert [
        json.loads(text) for _, text in values(rejects_df, "position", "record")
    ] == [json.loads(json.dumps(entries[n], default=str)) for n in (1, 3)]


def test_duplicate_json_key_keeps_last_value(spark):
    payloads_df = create_payloads_df(
        spark,
        ACTION_FEED,
        '[{"symbol": "1", "event_type": "SPLIT", "symbol": 2, "memo": {"ratio": 1}}]',
    )
    assert values(
        select_valid_records(parse_entries(payloads_df, ACTION_FEED), ACTION_FEED),
        "symbol",
        "ratio_value",
        "record",
    ) == [("2", None, '{"event_type":"SPLIT","memo":{"ratio":1},"symbol":2}')]
    profile_df = profile_record_keys(payloads_df, ACTION_FEED)
    assert values(
        profile_df,
        "json_key",
        "text_values",
        "number_values",
        "other_values",
        "is_alias",
    ) == [
        ("event_type", 1, 0, 0, True),
        ("memo", 0, 0, 1, False),
        ("symbol", 0, 1, 0, True),
    ]


def test_event_labels_are_normalized_and_classified(spark):
    expected_types = {
        "cash_dividend": "DIVIDEND_CASH",
        "　stock_split\t": "SPLIT",
        "무상증자": "BONUS_ISSUE",
        "stock split": "STOCK_SPLIT",
        "(weird  event)": "WEIRD_EVENT",
        "Straße": "STRASSE",
        "합병": "UNKNOWN",
        "   ": "UNKNOWN",
    }
    assert apply_to_texts(spark, canonical_event_type, expected_types) == expected_types
    expected_flags = {
        "SPLIT": True,
        "유상증자": True,
        "stock split": False,
        "DIVIDEND_CASH": False,
        "STOCK_DIVIDEND": False,
    }
    assert apply_to_texts(spark, affects_factor, expected_flags) == expected_flags


@pytest.mark.parametrize("market", ["sample_dir", "odd_dir"])
def test_rejects_and_unwrapped_records_match_reference_sql(request, spark, market):
    data_dir = request.getfixturevalue(market)
    expected_rejects = run_partial("rejected_records", data_dir)
    assert_same_rows(
        feeds.feed_record_rejects(spark, data_dir).drop("record"), expected_rejects
    )

    def index_records(table) -> dict:
        return {
            (row["api_name"], row["payload_id"], row["position"]): json.loads(
                row["record"]
            )
            for row in table.to_pylist()
        }

    expected_records = run_partial("unwrapped_records", data_dir)
    assert index_records(
        feeds.unwrap_payloads(spark, data_dir).toArrow()
    ) == index_records(expected_records)
