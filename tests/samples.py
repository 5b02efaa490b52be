"""Test input tables. All payments, IDs, addresses and malformed lines are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paysieve.schema import RAW_COLUMNS
from paysieve.sources.inputs import (
    DELIVERIES,
    LANDING_LINES,
    MODEL_SETTINGS,
    SCORE_LOG,
    STAGED,
)

TABLES = {
    table.name: table
    for table in (STAGED, DELIVERIES, LANDING_LINES, SCORE_LOG, MODEL_SETTINGS)
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "Web",
    "web ",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "雑貨",
    "\U0001f4b3",
    "～",
    "#7",
    "null",
)
NUMERIC_TEXTS = ("12", " -1.5e2 ", ".5", "7.", "NaN", "1e999", "1d", "0x1p3", "٣")
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "pending",
    "2024-03-01",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "0000-01-01 00:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00.5",
    " 2024-03-01 10:00:00",
    "2024-3-1 10:00:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2000-12-31 12:00:00",
    "2023-01-01 00:00:00",
    "1969-12-31 23:55:01",
    "1970-01-01 00:04:59",
    "1582-10-10 08:00:00",
)


def make_record(**overrides: object) -> dict:
    """Build a raw record from valid defaults and the given column overrides."""
    record = {
        "transaction_id": "t1",
        "customer_id": "c1",
        "transaction_timestamp": "2024-01-05 10:00:00",
        "transaction_amount": 100,
        "currency": "USD",
        "merchant_id": "m1",
        "merchant_category": "grocery",
        "payment_method": "wallet",
        "channel": "web",
        "device_type": "laptop",
        "device_id": "d1",
        "ip_address": "192.0.2.1",
        "customer_age": 40,
        "customer_region": "North",
        "account_age_days": 300,
        "is_international": 0,
        "previous_fraud_flag": 0,
        "fraud_label": 0,
    } | overrides
    amount = record["transaction_amount"]
    return record | {"transaction_amount": None if amount is None else Decimal(amount)}


def make_delivery_record(batch_id: int, **overrides: object) -> dict:
    return make_record(**overrides) | {
        "load_batch_id": batch_id,
        "ingestion_dt": datetime(2025, 1, 1) + timedelta(batch_id),
    }


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    fields = [
        (column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].fields.items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_raw_df(spark: SparkSession, records: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(STAGED.name, records), STAGED.ddl)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_file(folder: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores hidden files, so write and then rename to keep a running stream from reading a partial file.
    pq.write_table(make_arrow_table(name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def to_csv_line(record: Mapping) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [record[name] for name in RAW_COLUMNS]
    )
    return buffer.getvalue()


def _choose_with_edge_cases(
    rng: random.Random,
    typical_values: Sequence,
    edge_cases: Sequence,
    edge_case_rate: float = 0.1,
) -> object:
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _random_timestamp(rng: random.Random) -> datetime:
    """Draw a timestamp. Draws are often ten minutes, an hour, a day or a week apart, exactly or off by a second."""
    start = rng.choice([datetime(2023, 12, 25), datetime(2024, 3, 4)])
    minutes = rng.choice([0, 10, 60, 70, 150, 1430])
    return start + timedelta(
        days=rng.randrange(16), minutes=minutes, seconds=rng.choice([0, 0, 1, -1])
    )


def _make_edge_case_record(rng: random.Random, id_count: int) -> dict:
    customer_index = rng.randrange(70)
    customer_id = _choose_with_edge_cases(
        rng, ["guest", f"c{customer_index}", f"c{customer_index}"], [None, "", "Guest"]
    )
    device_ids = (
        [f"g{rng.randrange(40)}"]
        if customer_id == "guest"
        else [f"d{customer_index}"] * 12 + [f"d{customer_index + 1}"]
    )
    prior_fraud = _choose_with_edge_cases(rng, [0, 0, 1], [None, 2])
    return make_record(
        transaction_id=_choose_with_edge_cases(
            rng, [f"t{rng.randrange(id_count)}"], [None, "", "T1", "busy", "busy"]
        ),
        customer_id=customer_id,
        transaction_timestamp=_choose_with_edge_cases(
            rng, [str(_random_timestamp(rng))], EDGE_CASE_TIMESTAMPS
        ),
        transaction_amount=_choose_with_edge_cases(
            rng,
            [100, 100, f"{rng.lognormvariate(6, 2):.2f}", "10000", "10000.01"],
            [None, 0, "-0.01", -50, "0.05"],
        ),
        currency=_choose_with_edge_cases(
            rng, ["USD", "EUR"], EDGE_CASE_TEXTS + NUMERIC_TEXTS
        ),
        merchant_id=_choose_with_edge_cases(
            rng, ["m0", f"m{rng.randrange(30)}"], [None, ""]
        ),
        merchant_category=_choose_with_edge_cases(
            rng, ["grocery", "travel", "fuel"], (*EDGE_CASE_TEXTS, "x" * 300), 0.2
        ),
        payment_method=_choose_with_edge_cases(
            rng, ["wallet", "card"], EDGE_CASE_TEXTS
        ),
        channel=_choose_with_edge_cases(rng, ["web", "app", "pos"], EDGE_CASE_TEXTS),
        device_type=_choose_with_edge_cases(rng, ["laptop"], [None, "watch"]),
        device_id=_choose_with_edge_cases(rng, device_ids, [None] * 9 + [""]),
        ip_address=_choose_with_edge_cases(
            rng, ["192.0.2.1"], [None, "192.0.2.7, 2001:db8::1"]
        ),
        customer_age=_choose_with_edge_cases(
            rng, [18, 40, 100], [None, 17, 101, -3], 0.3
        ),
        customer_region=_choose_with_edge_cases(
            rng, ["North", "North", "South"], [None, "", "north"]
        ),
        account_age_days=_choose_with_edge_cases(
            rng, [customer_index * 31], [None, -1]
        ),
        is_international=_choose_with_edge_cases(rng, [0, 0, 1], [None, 2]),
        previous_fraud_flag=prior_fraud,
        fraud_label=_choose_with_edge_cases(
            rng, [0, 1, 1] if prior_fraud == 1 else [0] * 6 + [1], [None, None, 2]
        ),
    )


def _add_duplicate_versions(
    rng: random.Random, records: list[dict], prior_records: Sequence[dict]
) -> list[dict]:
    """Create ties by adding duplicates of prior records, either exact or differing in one column."""
    duplicates = []
    for _ in range(len(records) // 2):
        column = rng.choice(
            [*RAW_COLUMNS[1:], "customer_age", "transaction_amount", "fraud_label"]
        )
        duplicates.append(
            rng.choice(prior_records) | {column: _make_edge_case_record(rng, 1)[column]}
        )
    return rng.sample(records + duplicates, len(records) + len(duplicates))


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    valid_line = to_csv_line(make_record())
    amounts = (
        "1.",
        ".5",
        "1.234",
        "+1",
        "1e3",
        " 1",
        "-0",
        "007.5",
        "9" * 16,
        "9" * 17,
        "٣",
        "1,5",
    )
    ages = ("1.0", "-2147483648", "2147483648", "x", "4 ", "-")
    lines = [to_csv_line(_make_edge_case_record(rng, 1200)) for _ in range(120)]
    lines += [
        to_csv_line(make_record() | {"transaction_amount": amount})
        for amount in amounts
    ]
    lines += [to_csv_line(make_record() | {"customer_age": age}) for age in ages]
    lines += [
        valid_line.replace("grocery", field)
        for field in ('""', '""""', '"a"b', 'a"b', '"a', ' "a"', '"a,""b"","')
    ]
    lines += [
        valid_line,
        valid_line,
        valid_line + ",",
        valid_line[:-2],
        valid_line.replace("100", '"100"'),
        "," * 17,
        "",
        " ",
        "TOTAL 3",
    ]
    lines += [",".join(RAW_COLUMNS), ",".join(RAW_COLUMNS).upper()]
    file_names = ["a.csv", "a.csv", "week 1+2 50%/b=c.csv", "0012", "_late.csv", ""]
    return [
        {"file_name": rng.choice(file_names), "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]


def _make_edge_case_score(rng: random.Random, index: int) -> dict:
    record = _make_edge_case_record(rng, 1)
    model_version = rng.choice(["forest", "forest", "linear", "Forest", "quiet"])
    edge_cases = [
        None,
        float("nan"),
        -1.0,
        -0.01,
        -0.005,
        -0.0,
        0.0,
        0.3,
        0.7,
        1.0,
        1.005,
        1.01,
        1.02,
        0.29,
        0.57,
        0.59,
    ]
    return record | {
        "transaction_id": f"s{index}",
        "transaction_datetime": _random_timestamp(rng)
        + timedelta(microseconds=_choose_with_edge_cases(rng, [0], [1, 120_000])),
        "transaction_amount": record["transaction_amount"] or Decimal(0),
        "merchant_category": _choose_with_edge_cases(
            rng, [record["merchant_category"]], ["\U0001f4b3" * 255, "y" * 256], 0.02
        ),
        "fraud_label": 0 if model_version == "quiet" else record["fraud_label"],
        "model_version": model_version,
        "fraud_probability": _choose_with_edge_cases(
            rng, [rng.random(), rng.randrange(101) / 100, 0.9], edge_cases, 0.2
        ),
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small tables with many ties, nulls, boundary values and unusual strings.

    The data is skewed: one customer accounts for a third of the rows.
    """
    rng = random.Random(seed)
    base_records = [_make_edge_case_record(rng, 900) for _ in range(600)]
    staged = _add_duplicate_versions(rng, base_records, base_records)
    prior_records, deliveries = list(staged), []
    for batch_id in (2, 3, 10):
        records = _add_duplicate_versions(
            rng, [_make_edge_case_record(rng, 1200) for _ in range(60)], prior_records
        )
        prior_records += records
        deliveries += [make_delivery_record(batch_id, **record) for record in records]
    return {
        STAGED.name: staged,
        DELIVERIES.name: deliveries,
        LANDING_LINES.name: _make_edge_case_lines(rng),
        SCORE_LOG.name: [_make_edge_case_score(rng, index) for index in range(900)],
        MODEL_SETTINGS.name: [
            {"model_version": name, "alert_threshold": threshold}
            for name, threshold in {
                "forest": 0.57,
                "linear": 0.29,
                "unused": 0.5,
            }.items()
        ],
    }
