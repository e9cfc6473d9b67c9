"""Test decoding of API response bodies. The malformed bodies are synthetic."""

import json
import random

from skyledger.analytics.responses import validate_responses
from skyledger.operators.responses import decode_responses, unnest_daily
from skyledger.schemas import SERVICE_FIELDS
from tests.builders import body, day, frame, response, collect_rows

VALID_BODY = body({day(0): 27.2, day(1): None})


def make_body_with_member(member: str) -> str:
    """Return ``VALID_BODY`` with ``member`` appended to its ``daily`` object."""
    return f"{VALID_BODY[:-2]}, {member}}}}}"


EXPECTED_VERDICTS = {
    f" \n{VALID_BODY}\n": "ok",
    '{"daily": {"time": []}}': "ok",
    '{"daily": {"time": [], "precipitation_sum": "n/a"}}': "ok",
    f'{{"daily": 1, "end_mark": [], {VALID_BODY[1:]}': "ok",
    VALID_BODY.replace(
        '{"time"', '{"precipitation_sum": ["n/a", {"time": 1}], "time"'
    ): "ok",
    make_body_with_member('"precipitation_sum": [1, 2e0, 3]'): "ok",
    None: "bad_json",
    "": "bad_json",
    "null": "bad_json",
    f"[{VALID_BODY}]": "bad_json",
    VALID_BODY[:-1]: "bad_json",
    VALID_BODY + VALID_BODY: "bad_json",
    f"{VALID_BODY},{VALID_BODY}": "bad_json",
    VALID_BODY + "]}": "bad_json",
    VALID_BODY.replace('"', "'"): "bad_json",
    VALID_BODY.replace("27.2", "NaN"): "bad_json",
    VALID_BODY.replace("daily", "Daily"): "no_daily",
    json.dumps({"daily": '{"time": []}'}): "no_daily",
    f'{VALID_BODY[:-1]}, "daily": 1}}': "no_daily",
    '{"daily": {}}': "no_time",
    '{"daily": {"time": "[]"}}': "no_time",
    make_body_with_member('"time": ["2026-07-01", 20260702]'): "no_time",
    make_body_with_member('"precipitation_sum": [0.0]'): "bad_measures",
    make_body_with_member('"precipitation_sum": null'): "bad_measures",
    make_body_with_member('"precipitation_sum": [0.0, "0.5"]'): "bad_measures",
    make_body_with_member('"precipitation_sum": [0.0, 0.0, true]'): "bad_measures",
    VALID_BODY.replace("27.2", '"NaN"'): "bad_measures",
}


def collect_verdicts(spark, bodies: list[str | None]) -> dict:
    responses = frame(
        spark, "api_payloads", [response(i, text) for i, text in enumerate(bodies)]
    )
    return {
        bodies[i]: v
        for i, v in collect_rows(
            validate_responses(responses), "payload_seq", "verdict"
        )
    }


def reference_verdict(text: str) -> str:
    def is_list_of(values: object, *types: type) -> bool:
        return type(values) is list and all(
            v is None or type(v) in types for v in values
        )

    try:
        document = json.loads(text)
    except ValueError:
        return "bad_json"
    if not isinstance(document, dict):
        return "bad_json"
    if not isinstance(daily := document.get("daily"), dict):
        return "no_daily"
    if not is_list_of(days := daily.get("time"), str):
        return "no_time"
    arrays = [daily.get(field) for field in SERVICE_FIELDS.values()]
    is_valid = all(
        is_list_of(array, int, float) and len(array) >= len(days) for array in arrays
    )
    return "ok" if is_valid or not days else "bad_measures"


def test_each_body_gets_expected_verdict(spark):
    assert collect_verdicts(spark, list(EXPECTED_VERDICTS)) == EXPECTED_VERDICTS


def test_verdicts_for_fuzzed_bodies_match_reference_parser(spark):
    rng = random.Random(3)
    fuzz_tokens = [
        *'{}[],:"\\ 1e-.\t',
        "null",
        "true",
        '"x"',
        "{}",
        "[]",
        '"time":',
        "",
        "",
        "",
    ]
    bodies = []
    for _ in range(20_000):
        text = '{"units": {"a": ["b", 1]}, ' + VALID_BODY[1:]
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(fuzz_tokens)
                + text[pos + rng.choice([0, 1, 3, 4, 12]) :]
            )
        bodies.append(text)
    verdicts = collect_verdicts(spark, bodies)
    assert {
        text: v for text, v in verdicts.items() if v != reference_verdict(text)
    } == {}
    assert len(set(verdicts.values())) == 5


def test_http_error_takes_precedence_over_valid_body(spark):
    rows = [
        response(i, VALID_BODY, status=status)
        for i, status in enumerate([399, 400, None])
    ]
    verdicts = validate_responses(frame(spark, "api_payloads", rows))
    assert collect_rows(verdicts, "payload_seq", "verdict", "n_days") == [
        (0, "ok", 2),
        (1, "http_error", None),
        (2, "http_error", None),
    ]


def test_response_yields_one_record_per_date(spark):
    payload = response(1, make_body_with_member('"precipitation_sum": [1, 2.55, 3]'))
    records = unnest_daily(
        decode_responses(frame(spark, "api_payloads", [payload, payload]))
    )
    assert collect_rows(
        records, "pos", "reading_date", "temp_mean_c", "rainfall_mm"
    ) == [
        (0, "2026-07-01", 27.2, 1.0),
        (1, "2026-07-02", None, 2.55),
    ]
