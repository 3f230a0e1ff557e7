"""Generators for small extract tables full of edge cases that are rare in real data.

All accounts, names and corrupted lines are synthetic. The data is skewed: one sender, one group
of duplicates and one scored transfer each account for about a third of their table.
"""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txrisk.schemas import MODEL_FEATURES, Columns
from txrisk.sources.extracts import EXTRACT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(7,6)": pa.decimal128(7, 6),
}

# This timestamp falls in New York's spring daylight saving time (DST) gap.
START = datetime(2024, 3, 10, 2, 30)
MAX_AMOUNT = Decimal("9999999999999999.99")
ACCOUNTS = [
    None,
    "",
    "a1",
    "A1 ",
    "Ä1",
    "😀",
    "it's",
    'x,"y"\n',
    *(f"A{n}" for n in range(25)),
]
BANKS = [None, "", "007", "7", "12", "Bänk"]
CURRENCIES = [
    None,
    "",
    "USD",
    "USD",
    "usd",
    "Euro",
    "Euro",
    "Coin",
    "Dust",
    "Zed",
    "Éc",
    "Y",
    "X",
]
BATCHES = [None, "", "b1", "b2", "b3", "B3", "a/b c=d%", "ü" * 300, "_hidden", "007"]
RATES = {"USD": "1", "Euro": "1.085", "Coin": "38250", "Dust": "0.000035"}

TRANSFER_HEADER = (
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,"
    "Amount Paid,Payment Currency,Payment Format,Is Laundering"
)
ACCOUNT_HEADER = "Bank Name,Bank ID,Account Number,Entity ID,Entity Name"


def make_arrow_table(rows: Iterable[Mapping], columns: Columns) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema ``columns``. Missing fields are null."""
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all extracts as Parquet. Rates and model have defaults; other omitted tables are empty."""
    rates = [
        {"currency": name, "usd_rate": Decimal(rate)} for name, rate in RATES.items()
    ]
    tables = {"exchange_rates": rates, "scoring_model": scoring_model(), **tables}
    for name, columns in EXTRACT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write a full set of edge-case tables to ``output_dir``."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        processed_transactions=generate_transfers(rng),
        raw_transactions=generate_raw_transfers(rng),
        raw_accounts=register(rng),
        prediction_log=generate_score_log(rng),
        score_requests=requests(rng),
        run_events=run_events(rng),
        transaction_csv=generate_transfer_lines(rng),
        account_csv=generate_account_lines(rng),
    )


def _random_amount(rng: random.Random) -> Decimal:
    cents = rng.choice(
        [0, 1, 50, 100_000, 100_001, 200_000, -300, *rng.sample(range(10**6), 5)]
    )
    return Decimal(cents) / 100


def _random_label(rng: random.Random) -> bool | None:
    return rng.choice([None, True, False, False, False])


def generate_transfers(rng: random.Random, count: int = 600) -> list[dict]:
    """Generate seven weeks of silver transfers, with about half of the hot sender's in one hour."""
    rows = []
    for transaction_id in rng.sample(range(-5, 2 * count), count):
        is_hot_key = rng.random() < 1 / 3
        day = rng.randrange(49)
        hour = rng.choice([0, 5, 6, 9, 17, 18, 22, 23])
        if is_hot_key and rng.random() < 0.5:
            day, hour = 40, 9
        rows.append(
            {
                "transaction_id": transaction_id,
                "transaction_date": date(2024, 1, 25) + timedelta(day),
                "transaction_hour": hour,
                "from_bank": rng.choice(BANKS),
                "from_account": (
                    "HOT"
                    if is_hot_key
                    else rng.choice([*ACCOUNTS, f"S{transaction_id}"])
                ),
                "to_bank": rng.choice(BANKS),
                "to_account": (
                    f"R{rng.randrange(150)}" if is_hot_key else rng.choice(ACCOUNTS)
                ),
                "amount_usd": _random_amount(rng),
                "payment_format": rng.choice([None, "Wire"]),
                "is_cross_border": rng.random() < 0.7,
                "currency_mismatch": rng.random() < 0.2,
                "is_laundering": _random_label(rng),
                "processed_timestamp": START,
            }
        )
    duplicates = [
        {**rows[0], "from_account": "SAME", "transaction_id": 10**12 + n}
        for n in range(4)
    ]
    return rows + duplicates


def generate_raw_transfers(rng: random.Random) -> list[dict]:
    """Generate bronze transfers with conflicting duplicates and IDs interleaved across batches."""
    timestamps = [None, *(START + timedelta(hours=9 * step) for step in range(-9, 9))]
    keys = [
        {
            "txn_timestamp": rng.choice(timestamps),
            "from_account": rng.choice([*ACCOUNTS, "HOT", "HOT", "NEW", "R1", "SAME"]),
            "to_account": rng.choice([*ACCOUNTS, "NEWER"]),
            "amount_received": rng.choice(
                [None, _random_amount(rng), _random_amount(rng), _random_amount(rng)]
            ),
        }
        for _ in range(200)
    ]
    hot_key = {**keys[0], "txn_timestamp": START, "amount_received": Decimal("1.01")}
    # Converting these amounts to USD overflows the decimal type only if the currency is Coin.
    large_amount_keys = [
        {**key, "from_account": "BIG", "amount_received": Decimal(10**12)}
        for key in keys[:12]
    ]
    rows = []
    for raw_id in rng.sample(range(1000), 500):
        key = (
            hot_key
            if rng.random() < 1 / 3
            else rng.choice(keys + large_amount_keys * 4)
        )
        currencies = ["Coin", "Dust"] if key in large_amount_keys else CURRENCIES
        rows.append(
            {
                "id": raw_id,
                **key,
                "from_bank": rng.choice(BANKS),
                "to_bank": rng.choice(BANKS),
                "receiving_currency": rng.choice(currencies),
                "amount_paid": rng.choice([None, MAX_AMOUNT]),
                "payment_currency": rng.choice(CURRENCIES),
                "is_laundering": _random_label(rng),
                "batch_id": rng.choice(BATCHES),
                "ingestion_timestamp": START + timedelta(seconds=raw_id),
            }
        )
    return rows + [{**rows[0], "to_account": "TWIN", "id": 1000 + n} for n in range(2)]


def register(rng: random.Random) -> list[dict]:
    """Generate raw account records with duplicates, conflicting values and missing accounts."""
    return [
        {
            "id": row_id,
            "bank_name": rng.choice([None, "", "First", "Second"]),
            "bank_id": rng.choice(BANKS[:-1]),
            "account_number": rng.choice([*ACCOUNTS[:25], "HOT", "IDLE"]),
            "entity_id": rng.choice([None, "", "E1", "E2", "E3", f"E{row_id}"]),
            "entity_name": rng.choice([None, "Owner", "Öwner"]),
            "batch_id": rng.choice(BATCHES),
            "ingestion_timestamp": START,
        }
        for row_id in rng.sample(range(300), 90)
    ]


def generate_score_log(rng: random.Random) -> list[dict]:
    """Generate scores with ties at band boundaries, duplicates, unknown transfers and out-of-range values."""
    edge_case_scores = [
        None,
        "-0.1",
        "1.5",
        "0",
        "1",
        "0.29",
        "0.3",
        "0.5",
        "0.6",
        "0.499999",
    ]
    rows = []
    for prediction_id in rng.sample(range(9000), 6000):
        score = rng.choice(
            [*edge_case_scores, *(f"{rng.random():.6f}" for _ in range(20))]
        )
        rows.append(
            {
                "prediction_id": prediction_id,
                "transaction_id": rng.choice(
                    [None, *[10**12] * 3, *rng.sample(range(1200), 5)]
                ),
                "model_version": rng.choice([None, "", "v/1 é", "V1", *["v1"] * 6]),
                "fraud_probability": score and Decimal(score),
                "prediction_timestamp": rng.choice(
                    [None, START + timedelta(rng.randrange(20))]
                ),
            }
        )
    single_class_row = {
        "prediction_id": -1,
        "transaction_id": 10**12,
        "model_version": "single",
    }
    return [*rows, {**single_class_row, "fraud_probability": Decimal("0.2")}]


def generate_valid_payload(rng: random.Random) -> dict[str, str]:
    """Generate the fields of a valid request, with each value encoded as JSON text."""
    fields = {"transaction_hour": "int", **MODEL_FEATURES}
    return {
        name: str(round(rng.random() * 3, 2) if dtype == "double" else rng.randrange(2))
        for name, dtype in fields.items()
    }


def requests(rng: random.Random) -> list[dict]:
    """Generate scoring requests with invalid fields, malformed payloads and duplicate deliveries."""
    tokens = """null true false "true" NaN Infinity -Infinity "NaN" 1e999 "1.0" "n/a" "" "1d" [1]
        {"a":1,"a":2} -1 0.5 1.0 7 24 100 100.5 1e0 -0.0 12345678901234567890123""".split()
    rows = []
    for request_id in range(300):
        pairs = list(generate_valid_payload(rng).items())
        rng.shuffle(pairs)
        name, token = pairs[0][0], rng.choice(tokens)
        pairs = rng.choice(
            [
                pairs,
                pairs[1:],
                [(name.upper(), "1"), *pairs[1:]],
                [(name, token), *pairs],
                [("memo", json.dumps('"true" }' * 3000)), *pairs],
                *[[*pairs, (name, token)]] * 5,
            ]
        )
        payload = "{" + ", ".join(f'"{name}": {token}' for name, token in pairs) + "}"
        edge_cases = [
            None,
            "",
            "null",
            "5",
            "{}",
            payload[:-9],
            f"[{payload}]",
            f" {payload}\n",
        ]
        edge_cases += [payload + suffix for suffix in ["x", "]", ",{}", "}"]] + [
            payload.replace('"', "'")
        ]
        rows.append(
            {
                "request_id": request_id,
                "requested_at": START,
                "threshold": rng.choice(
                    [*[None] * 9, 0.0, 0.3, 1.0, 1.1, -0.1, float("nan")]
                ),
                "payload": (
                    edge_cases[request_id] if request_id < len(edge_cases) else payload
                ),
            }
        )
    return rows + rng.choices(rows, k=60)


def scoring_model() -> list[dict]:
    """Generate a logistic model with scores in all three risk bands and one zero-spread feature."""
    rng = random.Random(0)
    spreads = {"is_weekend": 0.0, "amount_z_score": 3.0, "amount_percentile": 30.0}
    spreads |= {
        "from_pagerank": 0.01,
        "to_pagerank": 0.01,
        "hours_since_last_txn": 500.0,
    }
    default_spreads = {"int": 1.0, "bigint": 100.0, "double": 1e5}
    return [
        {
            "feature_name": name,
            "feature_index": index,
            "center": rng.uniform(-0.01, 0.01),
            "spread": spreads.get(name, default_spreads[dtype]),
            "coefficient": rng.uniform(-0.5, 0.5),
        }
        for index, (name, dtype) in enumerate(
            {"intercept": "int", **MODEL_FEATURES}.items()
        )
    ]


def run_events(rng: random.Random) -> list[dict]:
    """Generate run events with duplicate, missing and out-of-order completions."""
    rows = []
    for event_id in rng.sample(range(500), 120):
        batch_id = rng.choice([*BATCHES[:-2], "archived"])
        statuses = [
            "RUNNING",
            "FAILED",
            "SUCCESS" if batch_id in ("b1", "b3") else "PAUSED",
        ]
        started_at = START + timedelta(
            hours=rng.randrange(-40, 40), microseconds=700_000
        )
        rows.append(
            {
                "event_id": event_id,
                "run_id": rng.randrange(50),
                "job_name": rng.choice(["load", "Load", ""]),
                "run_status": rng.choice(statuses),
                "started_at": started_at,
                "finished_at": rng.choice(
                    [None, started_at + timedelta(seconds=7200.6)]
                ),
                "rows_processed": rng.choice([None, 9, 50]),
                "rows_failed": rng.choice([None, 0, 1]),
                "error_message": rng.choice([None, "no " * 4000]),
                "batch_id": batch_id,
            }
        )
    return rows


def _format_csv_line(fields: Iterable[str], rng: random.Random) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_file_rows(
    headers: Mapping[str, str], generate_field, rng: random.Random
) -> list[dict]:
    rows = []
    for file_name, header in headers.items():
        columns = next(csv.reader([header]))
        lines = [_format_csv_line(map(generate_field, columns), rng) for _ in range(40)]
        bad_lines = [
            "",
            "   ",
            "\t",
            header,
            lines[0],
            lines[1][:25],
            lines[2] + ",",
            lines[3] + ',"open',
        ]
        body = (
            []
            if "bare" in file_name
            else rng.sample(lines + bad_lines, len(lines + bad_lines))
        )
        for index, line in enumerate([header, *body]):
            rows.append(
                {"file_name": file_name, "line_no": 3 * index - 4, "line_text": line}
            )
    return rng.sample(rows, len(rows))


def _text(rng: random.Random) -> str:
    return rng.choice(
        ["", " ", "007", " pad ", "a,b", 'say "hi"', '"', "Ünï", "\\N", '",' * 3000]
    )


def generate_transfer_lines(rng: random.Random) -> list[dict]:
    """Generate transfer CSV lines covering edge-case file names, headers and each type of bad record."""
    timestamps = ["2024/03/10 02:30", "2024-02-29 23:59:59", "1500/01/01 00:00"] * 12
    timestamps += [
        "",
        "2023/02/29 10:00",
        "2024/03/10 24:00",
        "2024/3/10 02:30",
        "2024-03-10 02:30",
    ]
    timestamps += [" 2024/03/10 02:30", "2024-03-10 02:30:60", "0000/01/01 00:00"]
    amounts = [
        "1.005",
        "-1.005",
        "007",
        "",
        "0.004999",
        str(MAX_AMOUNT),
        "0." + "9" * 50,
    ] * 9
    amounts += [
        "9999999999999999.995",
        "1,250.00",
        "NaN",
        "1e3",
        "+1",
        "1.",
        ".5",
        " 1",
        "١",
    ]

    def generate_field(name: str) -> str:
        if name == "Timestamp":
            return rng.choice(timestamps)
        if name == "Is Laundering":
            return rng.choice(["0", "1"] * 12 + ["", "true", "01", "1 "])
        return rng.choice(amounts) if name.startswith("Amount") else _text(rng)

    columns = TRANSFER_HEADER.split(",")
    explicit_columns = [
        *columns[:2],
        "From Account",
        columns[3],
        "To Account",
        *columns[5:],
    ]
    headers = {
        "plain.csv": TRANSFER_HEADER,
        "plain.txt": ",".join(f'"{name}"' for name in columns),
        "bare.csv": TRANSFER_HEADER,
        "_a b+c%20/[d]*é.csv": ",".join(reversed(explicit_columns)),
        "numbered.csv": ",".join(
            [*columns[:2], "Account.1", *columns[3:], "Memo", "To Bank"]
        ),
        "single.csv": ",".join(columns[:4] + columns[5:]),
        "miscased.csv": TRANSFER_HEADER.replace("Amount Paid", "amount paid"),
        "headless.csv": "",
    }
    return _generate_file_rows(headers, generate_field, rng)


def generate_account_lines(rng: random.Random) -> list[dict]:
    """Generate account CSV lines with reordered, duplicate and missing columns."""
    columns = ACCOUNT_HEADER.split(",")
    headers = {
        "plain.csv": ACCOUNT_HEADER,
        "reordered.csv": ",".join(
            [*reversed(columns), "Bank ID", "Account", "Account"]
        ),
        "short.csv": ",".join(columns[1:4]),
    }
    return _generate_file_rows(headers, lambda name: _text(rng), rng)
