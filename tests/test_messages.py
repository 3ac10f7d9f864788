"""Test message formats and their adapters. The corrupt payloads and host names are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrameReader
from pyspark.sql.functions import expr

from tallyhouse.domain import TRANSACTION_COLUMNS
from tallyhouse.reports.logs import latest_events
from tallyhouse.sources.database import DatabaseTables, Relation
from tallyhouse.sources.logs import read_json_logs, write_json_logs
from tallyhouse.sources.messages import (
    decode_messages,
    decode_trusted,
    encode_dead_letters,
    encode_transactions,
)
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tallyhouse.sources.topics import Kafka, Outbox, from_kafka_records
from tests.support import NOW, rows, transfer

VALID_PAYLOAD = (
    '{"transaction_id": "tx1", "sender_id": 1, "receiver_id": 2, "amount": 5.00, "currency": "USD", '
    '"timestamp": "2025-03-15", "status": "failed"}'
)


def decoded(spark, payloads, column):
    messages_df = literal_table(
        spark, [(payload,) for payload in payloads], "payload string"
    ).repartition(1)
    return dict(decode_messages(messages_df).select("payload", column).collect())


def test_payload_must_be_single_strict_json_object(spark):
    malformed = [
        None,
        "",
        " ",
        "ping",
        "null",
        "12",
        '"text"',
        VALID_PAYLOAD[:-5],
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD.replace('"', "'"),
    ]
    malformed += [
        VALID_PAYLOAD + suffix
        for suffix in ("x", VALID_PAYLOAD, f",{VALID_PAYLOAD}", "]", "]{}", ",{}]")
    ]
    malformed += [
        VALID_PAYLOAD.replace("5.00", number)
        for number in ("NaN", "05", "5.", "+5", ".5", "5 5")
    ]
    malformed += [
        VALID_PAYLOAD.replace("}", ",}"),
        VALID_PAYLOAD.replace("{", "{1: 2, "),
        VALID_PAYLOAD.replace("USD", "U\tD"),
        "a\t" * 6,
    ]
    assert decoded(spark, malformed, "faults") == dict.fromkeys(malformed, "payload")


def test_decoding_ignores_formatting_and_extra_keys(spark):
    fields = json.loads(VALID_PAYLOAD)
    valid_payloads = [
        VALID_PAYLOAD,
        f" \n{json.dumps(dict(reversed(fields.items())), indent=2)}\n",
        json.dumps(
            {
                "memo": 'say "7", \\ 8' * 2000,
                "device": {"amount": -1, "tags": [1, [2e9]]},
                **fields,
            }
        ),
        VALID_PAYLOAD.replace("USD", "\\u0055SD").replace(
            '"sender_id": 1', '"sender_id": " 1"'
        ),
    ]
    assert decoded(spark, valid_payloads, "faults") == dict.fromkeys(valid_payloads, "")


def test_numbers_are_validated_from_raw_literals(spark):
    large_amount = "1234567890123456.12"
    amounts = {
        large_amount: large_amount,
        "1.23456789012345612e15": large_amount,
        "1e2": "100",
    }
    expected = {
        VALID_PAYLOAD.replace("5.00", literal): Decimal(value)
        for literal, value in amounts.items()
    }
    assert decoded(spark, expected, "amount") == expected
    expected_faults = {
        VALID_PAYLOAD.replace("5.00", "5.000000000000000000001"): "amount",
        VALID_PAYLOAD.replace("5.00", '{"units": 5}'): "amount",
        VALID_PAYLOAD.replace(": 1,", ": 1e0,"): "sender_id",
        VALID_PAYLOAD.replace(": 1,", ": true,"): "sender_id",
        VALID_PAYLOAD.replace('"2025-03-15"', "1742040207.0"): "timestamp",
        VALID_PAYLOAD.replace('"2025-03-15"', "1742040207"): "",
        VALID_PAYLOAD.replace("currency", "Currency"): "currency",
        "{}": "transaction_id,sender_id,receiver_id,amount,currency,timestamp,status",
    }
    assert decoded(spark, expected_faults, "faults") == expected_faults


def test_decoding_fuzzed_payloads_matches_strict_json_parser(spark):
    def parse_raw_amount(payload):
        def reject_constant(constant):
            raise ValueError(constant)

        try:
            parsed = json.loads(
                payload, parse_int=str, parse_float=str, parse_constant=reject_constant
            )
        except ValueError:
            return "unreadable"
        return parsed.get("amount") if isinstance(parsed, dict) else "unreadable"

    rng, payloads = random.Random(9), set()
    for _ in range(5000):
        characters = list(VALID_PAYLOAD)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'"\\{}[],:-+.eE019 \n\t/ué\x00\ufeff']
            )
        payloads.add("".join(characters))
    expected = {payload: parse_raw_amount(payload) for payload in payloads}
    assert (
        decoded(
            spark, payloads, expr("if(faults = 'payload', 'unreadable', raw_amount)")
        )
        == expected
    )


def test_published_transactions_round_trip(spark, tmp_path):
    transfers = [
        transfer(1, amount="9999999999999999.99", at="1970-01-01 00:00:00.000001"),
        transfer(2, currency='"\n '),
    ]
    outbox = Outbox(SharedPath(spark, tmp_path))
    assert rows(outbox.read()) == []
    for _ in range(2):
        outbox.publish(
            encode_transactions(
                literal_table(spark, transfers, SCHEMAS["staged_transactions"])
            ),
            token="once",
        )
    assert rows(decode_trusted(outbox.read()), *TRANSACTION_COLUMNS) == [
        row[1:-1] for row in transfers
    ]
    assert rows(
        decode_messages(outbox.read()).filter("is_valid"), *TRANSACTION_COLUMNS
    ) == [transfers[0][1:-1]]


def test_dead_letter_includes_all_keys_when_payload_is_null(spark):
    schema = "topic string, partition_id bigint, msg_offset bigint, payload string, error_text string"
    topic, payload = encode_dead_letters(
        literal_table(spark, [("pay", 3, 2**40, None, "why")], schema)
    ).first()
    dead_letter = json.loads(payload)
    assert (
        datetime.fromisoformat(dead_letter.pop("timestamp")).utcoffset().total_seconds()
        == 0
    )
    source_position = {
        "original_topic": "pay",
        "original_partition": 3,
        "original_offset": 2**40,
    }
    assert (topic, dead_letter) == (
        "pay.DLQ",
        {**source_position, "message": None, "error": "why"},
    )


def test_kafka_records_convert_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        literal_table(spark, [(None, b"caf\xc3\xa9\xff", "pay", 1, 5, NOW)], schema)
    )
    assert (
        messages_df.dtypes == literal_table(spark, [], SCHEMAS["topic_messages"]).dtypes
    )
    assert rows(messages_df) == [("pay", 1, 5, NOW, "café\ufffd")]
    options = Kafka(
        "broker.invalid:9092", options={"startingOffsets": "earliest"}
    ).read_options(500, cores=8)
    assert (options["maxOffsetsPerTrigger"], options["startingOffsets"]) == (
        "500",
        "earliest",
    )


def test_json_logs_round_trip(spark, tmp_path):
    events = [
        (datetime(2025, 3, 1, 1, 2, 3, 4), None, "", *[None] * 5),
        (NOW, "INFO", "a\nb", *"wxyz", 7),
    ]
    write_json_logs(
        literal_table(spark, events, SCHEMAS["app_logs"]), tmp_path / "logs"
    )
    (tmp_path / "logs" / "noise.json").write_text("not a log event\n")
    logs_df = read_json_logs(spark, tmp_path / "logs")
    assert rows(logs_df) == [(None, None, "not a log event", *[None] * 5), *events]
    assert rows(latest_events(logs_df, k=2), "place", "message") == [
        (1, "a\nb"),
        (2, ""),
    ]


def test_jdbc_reads_partition_by_key_range_and_map_column_names(spark, monkeypatch):
    jdbc_calls = []

    def fake_jdbc(reader, url, table, properties, **partitioning):
        jdbc_calls.append(partitioning)
        if not partitioning:
            return literal_table(spark, [(3, 9)], "low int, high int")
        schema = "id int, first_name string, last_name string, date_of_birth date, sex string"
        return literal_table(spark, [(3, "A", "B", date(2000, 1, 1), "F")], schema)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    tables = DatabaseTables(
        spark,
        "jdbc:none",
        {"app_users": Relation("users", {"user_id": "id"})},
        connections=4,
    )
    assert (
        tables["app_users"].dtypes
        == literal_table(spark, [], SCHEMAS["app_users"]).dtypes
    )
    assert jdbc_calls[-1] == {
        "column": "id",
        "lowerBound": 3,
        "upperBound": 10,
        "numPartitions": 4,
    }
    assert "currencies" not in tables
