"""Synthetic tables with dirty data and skew: a single hot key covers about a third of the rows."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal

from claimsieve.schemas import CHRONIC_CONDITIONS, CLAIMS_RAW, PAYMENT
from tests.support import claim, make_message, make_review

N_CLAIMS = 1500
INVALID_DATES = [
    None,
    "0",
    "",
    "nan",
    "2023-01-05",
    " 20230105",
    "2023010",
    "20230230",
    "00000101",
]
EDGE_CASE_CODES = [
    None,
    "",
    " 401",
    "401 ",
    "４０１",
    "dia01",
    "DİA1",
    "90935",
    "😀",
    "￿",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "claims_raw": _generate_claim_history(rng),
        "claim_file_lines": _generate_file_lines(rng),
        "claim_feed": _generate_claim_feed(rng),
        "claim_reviews": [
            make_review(
                n,
                rng.randrange(0, 2400, 12),
                rng.randrange(1700),
                _generate_fraud_label(rng),
            )
            for n in range(900)
        ],
    }


def _generate_fraud_label(rng: random.Random) -> bool | None:
    return rng.choices([True, False, None], [1, 6, 1])[0]


def _sample_skewed_value(
    rng: random.Random, hot_value, typical_value, edge_cases: list
):
    return rng.choices([hot_value, typical_value, rng.choice(edge_cases)], [35, 57, 8])[
        0
    ]


def _generate_claim_values(rng: random.Random) -> dict:
    start = date(2022, 11, 1) + timedelta(days=rng.choice([30, rng.randrange(600)]))
    end = start + timedelta(days=rng.choice([0, 0, 0, 1, 3, 40, -2]))
    provider = _sample_skewed_value(rng, 1, rng.randrange(2, 60), [None])
    patient_no = (provider or 0) + rng.randrange(8)
    procedure = _sample_skewed_value(
        rng, "99213", f"G{rng.randrange(12)}", EDGE_CASE_CODES
    )
    payment = Decimal(round(rng.lognormvariate(8, 1.2))) / 100
    payment = rng.choices([payment, None, 0, -payment, 50], [80, 3, 3, 3, 11])[0]
    payment = {57: None, 58: 0, 59: -abs(payment or 1)}.get(
        provider, 75 if procedure == "G0" else payment
    )
    birth_date = f"19{rng.randrange(20, 70)}0615"
    return {
        "patient": _sample_skewed_value(
            rng, "HOT", f"P{patient_no}", [None, "", "hot"]
        ),
        "born": _sample_skewed_value(
            rng, "19400229", birth_date, [*INVALID_DATES, "20280702"]
        ),
        "died": _sample_skewed_value(rng, "0", "0", [*INVALID_DATES, "20230301"]),
        "bene_sex_ident_cd": rng.choice(["1", "2", None]),
        "bene_race_cd": rng.choice(["1", "2", "3", "", None]),
        "state": _sample_skewed_value(
            rng, "05", f"{rng.randrange(6):02d}", [None, "5"]
        ),
        "bene_county_cd": rng.choice(["010", "020", None]),
        "plan": _sample_skewed_value(rng, 12, 12, [None, 0, -1, 99]),
        "hospital": rng.choice([12, 0, None]),
        **{name: rng.choice([1, 2, 2, None]) for name in CHRONIC_CONDITIONS},
        **{
            f"medreimb_{kind}": rng.choice([None, 0, 120])
            for kind in ("ip", "op", "car")
        },
        "start": rng.choices([f"{start:%Y%m%d}", rng.choice(INVALID_DATES)], [92, 8])[
            0
        ],
        "end": rng.choices(
            [f"{end:%Y%m%d}", rng.choice([*INVALID_DATES, "20991231"])], [92, 8]
        )[0],
        "diagnosis": _sample_skewed_value(
            rng, "401", rng.choice(["401", "250", "585"]), EDGE_CASE_CODES
        ),
        "provider": provider,
        "procedure": procedure,
        "pay": payment,
        "deductible": rng.choice([None, 0, 0, 1]),
        "coinsurance": rng.choice(
            [None, 25, *[round(Decimal(payment or 0) / 5, 2)] * 8]
        ),
    }


def _generate_claim_history(rng: random.Random) -> list[dict]:
    rows = [claim(n, **_generate_claim_values(rng)) for n in range(N_CLAIMS)]
    rows[3][PAYMENT] = "99999999999.99"
    rows += [dict(rows[10])] * 700 + [
        claim(n, **_generate_claim_values(rng)) for n in (11, 12, 12)
    ]
    rows += [claim(None, **_generate_claim_values(rng)) for _ in range(40)] + [
        claim(None),
        claim(-5),
    ]
    rng.shuffle(rows)
    return rows


def _generate_claim_feed(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(600):
        clm_id = _sample_skewed_value(
            rng, 20, rng.randrange(N_CLAIMS - 100, N_CLAIMS + 150), [None, 10, 11]
        )
        hour = rng.randrange(0, 2000, 6)
        delay = rng.choice([0, 0, -3, 24, 24.01, 200])
        is_void = rng.random() < 0.15
        rows.append(
            make_message(n, hour, clm_id, is_void, delay, **_generate_claim_values(rng))
        )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_file_lines(rng: random.Random) -> list[dict]:
    columns = CLAIMS_RAW.names
    layouts = {
        "big file+1%.csv": ([name.upper() for name in columns], 150),
        "shuffled.CSV": (rng.sample(columns, 40) + ["note", "CLM_ID"], 60),
        "padded[2].csv": ([" clm_id", *columns[:20], PAYMENT], 3),
        "header_only.csv": (columns, 0),
        "_late.csv": (columns, 2),
        ".x.csv": (columns, 1),
        "claims 10:30.csv": (columns, 1),
    }
    # Deliberately corrupted fields and lines.
    dirty_values = [
        "NA",
        "na",
        "#N/A",
        "$5",
        "1,250.00",
        "inf",
        " 12 ",
        "+12",
        "12.0",
        "1.005",
    ]
    dirty_values += [
        "4.001E+14",
        'say "hi"',
        "back\\",
        "жé",
        "1e30",
        "-.5",
        "2147483648",
        " ",
    ]
    rows = []
    for file_name, (header, n_records) in layouts.items():
        lines = [_format_csv_line(header)]
        for _ in range(n_records):
            record = claim(rng.randrange(2000), **_generate_claim_values(rng))
            fields = [record.get(name.lower()) for name in header]
            fields[rng.randrange(len(fields))] = rng.choice(dirty_values)
            line, truncated = _format_csv_line(fields), _format_csv_line(fields[:9])
            lines += rng.choices(
                [line, truncated, "", line + ",1", truncated + ',"cut'],
                [30, 1, 1, 1, 1],
            )
        lines += (
            [lines[0], " ", lines[1], '5" tube,"a""b"c""d,"e,"f'] if n_records else []
        )
        rows += [
            {"file_name": file_name, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, 1)
        ]
    rng.shuffle(rows)
    return rows


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
