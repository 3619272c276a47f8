"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from onwing.schema import (
    FAN_MARGIN,
    HPC_TEMPERATURE,
    HPT_TEMPERATURE,
    LPC_TEMPERATURE,
    SENSORS,
)

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 1)
SKEWED_ENGINE_ID = 1
LARGE_ID = 2**60


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    telemetry = readings(rng)
    return {
        "readings": telemetry,
        "split_lists": split_lists(),
        "predictions": predictions(rng, telemetry),
        "forecasts": forecasts(rng),
        "csv_uploads": csv_uploads(),
        "run_archive": run_archive(),
        "model_terms": model_terms(),
        "model_nodes": model_nodes(),
        "advice_texts": advice_texts(),
    }


def _generate_reading(
    rng: random.Random, engine_id: int, cycle: int | None, rul: int | None
) -> dict:
    wear = 0 if rul is None else -rul / 60
    row = {
        name: round(100 * i + wear * (i % 3) + rng.gauss(0, 1), 2)
        for i, name in enumerate(SENSORS, 1)
    }
    for name in SENSORS:
        if rng.random() < 0.06:
            row[name] = rng.choice([None, None, NAN, INF, -INF, row[name] + 40])
    state = rng.choice(
        ["critical", "degraded", "healthy"] * 5
        + [None, "", "Healthy", " degraded", "dégradé"]
    )
    return row | {
        "fan_speed_demand_pct": rng.choice([0.1] * 9 + [None]),
        "lpc_stall_margin": rng.choice([None, NAN]),
        "engine_id": engine_id,
        "fd_set": rng.choice(["a", "b", 'with "quotes",\nand a break', None]),
        "flight_cycle_number": cycle,
        "rul": rul,
        "health_state": state,
        "recorded_at": START + timedelta(hours=rng.randrange(900)),
    }


def readings(rng: random.Random) -> list[dict]:
    """Generate readings with key skew and duplicates.

    One engine has half of the rows and a long sensor outage, and one reading is repeated 120 times.
    """
    rows = []
    for i in range(600):
        cycle = i // 3
        rows.append(
            _generate_reading(
                rng, SKEWED_ENGINE_ID, None if i % 97 == 5 else cycle, 210 - cycle
            )
        )
        rows[-1] |= {HPT_TEMPERATURE: None} if 150 < i < 520 else {}
        rows[-1] |= (
            {FAN_MARGIN: None, "fan_stall_margin_trend": None} if i > 200 else {}
        )
    for engine_id in range(2, 32):
        lifetime = rng.randrange(120, 300)
        for cycle in rng.sample(range(lifetime), rng.choice([1, 2, 5, 6, 13, 25, 40])):
            row = _generate_reading(
                rng,
                engine_id,
                cycle,
                None if engine_id == 5 or rng.random() < 0.03 else lifetime - cycle,
            )
            rows.append(
                row
                | {3: {HPC_TEMPERATURE: None}, 4: {LPC_TEMPERATURE: 300.1}}.get(
                    engine_id % 10, {}
                )
            )
    rows += [_generate_reading(rng, 40, cycle, 9) for cycle in (None, None)]
    rows += [_generate_reading(rng, 41, cycle, 0) for cycle in (0, 0, -3)]
    rows += [_generate_reading(rng, 123456, 7, 30) | {HPC_TEMPERATURE: -1e-8}]
    base_row = _generate_reading(rng, 42, 5, 80)
    rows += [
        base_row | {"press_ratio_fan": zero, FAN_MARGIN: missing}
        for zero, missing in ((0.0, NAN), (-0.0, None))
    ]
    rows += [_generate_reading(rng, 43, 11, 55)] * 120 + rng.sample(rows, 15)
    rng.shuffle(rows)
    return [
        row | {"reading_id": 3 * index + LARGE_ID * (index > 700)}
        for index, row in enumerate(rows)
    ]


def split_lists() -> list[dict]:
    assignments = [
        (engine_id, ("train", "train", "validation", "test")[engine_id % 4])
        for engine_id in range(1, 29)
    ]
    edge_cases = [
        (2, "validation"),
        (2, "train"),
        (3, "train"),
        (999, "test"),
        (8, "Test"),
        (41, "a/b=c"),
        (40, ""),
    ]
    return [
        {"engine_id": engine_id, "split_name": name}
        for engine_id, name in assignments + edge_cases
    ]


def predictions(rng: random.Random, telemetry: list[dict]) -> list[dict]:
    labelled = [row for row in telemetry if row["rul"] is not None]
    scored = [
        ("wide", row, (row["rul"] or 0) + round(rng.gauss(3, 20)))
        for row in telemetry[:700]
    ]
    scored += [
        ("Wide", row, rng.choice([None, NAN, INF, -4.5, 60.25]))
        for row in telemetry[650:720]
    ]
    scored += [
        (name, row, (row["rul"] or 0) + 2.0)
        for row in telemetry[:90]
        for name in ("steady", "steady_too")
    ]
    scored += [
        ("once", labelled[0], 500.0),
        ("twice", labelled[0], 1.0),
        ("twice", labelled[1], 300.5),
    ]
    scored += [("lost", {"reading_id": -1}, 10.0), ("wide", {"reading_id": -1}, 10.0)]
    rows = [
        {
            "reading_id": reading["reading_id"],
            "model_name": model,
            "predicted_rul": value,
            "scored_at": START + timedelta(hours=rng.randrange(120)),
        }
        for model, reading, value in scored
    ]
    return rng.sample(rows + rows[:1] * 80 + rows[-30:], len(rows) + 110)


def forecasts(rng: random.Random) -> list[dict]:
    raw_cycles = [
        "12",
        " 401 ",
        "+4.5e2",
        "212.0",
        "212 cyc",
        "n/a",
        "NaN",
        "1e999",
        "0x1p9",
        "500d",
        "",
        None,
    ]
    statuses = [
        "Good",
        " GOOD ",
        "fair\t",
        "on-watch",
        "état moyen",
        "2nd look",
        "",
        "  ",
        None,
    ]
    notes = [None] * 6 + [
        "",
        " padded ",
        'say "hi", twice',
        "a\nb",
        "c\r\nd\r",
        "100%_\\",
        "осмотр",
        "BORESCOPE",
        "#1",
    ]
    rul_values = [
        None,
        NAN,
        INF,
        -3.0,
        5.0,
        30.0,
        40.0,
        43.0,
        44.0,
        50.0,
        50.5,
        57.0,
        58.0,
        120.0,
        250.0,
        251.0,
        900.0,
    ]
    rows = [
        {
            "forecast_id": forecast_id,
            "engine_id": (
                SKEWED_ENGINE_ID
                if forecast_id % 3 == 0
                else rng.choice([*range(2, 150), 123456])
            ),
            "issued_at": START
            + timedelta(days=rng.randrange(45), hours=rng.choice([0, 23])),
            "flight_cycle_number": rng.choice(raw_cycles),
            "predicted_rul": rng.choice(rul_values),
            "health_status": rng.choice(statuses),
            "failure_reason": rng.choice(notes),
            "action_required": rng.choice(notes),
        }
        for forecast_id in range(600)
    ]
    return rng.sample(rows + rows[:40] + rows[:1] * 60, 700)


def csv_uploads() -> list[dict]:
    header = "engine_id,flight_cycle_number,rul,health_state,fan_stall_margin"
    bodies = [
        None,
        "",
        "\ufeff\r\n\n",
        header,
        f"\ufeff{header}\r\n1,1,100,healthy,22.5\r\n\r\n1,2,99,,n/a\r\n",
        f'{header}\n1,1,98,"says ""ok"", really", 1.5e1 \n1,1,97,"",inf\n{header}\n"2","3","4"," x ","-.5"',
        f'{header}\n3,1,5,"open,1\n3,2,5,mid"dle,1\n3,3,5,"a"b,1\n3,4,5\n3,5,5,a,1,extra\n \n3,,5,a,1',
        f"{header}\n+7, 8 ,1.0,a,1e999\n7.0,1,1,a,1\n9223372036854775808,1,1,a,1\n٣,1,1,a,1\n-7,2,\t3,a,1f",
        "rul,extra,engine_id,rul,fd_set,flight_cycle_number\n5,x,4,,,1\n6,y,4,,,1",
        '"engine_id","rul","a,b"\n8,1,\n8,2,""',
        "Engine_ID,rul\n1,2",
        "engine_id ,RUL,fd_set\n1,2,\n1",
        f"\n{header}\n1,1,1,a,1",
    ]
    return [
        {
            "upload_id": i,
            "file_name": "a.csv",
            "received_at": START - timedelta(days=i % 3),
            "body": body,
        }
        for i, body in enumerate(bodies + bodies[4:6])
    ]


def run_archive() -> list[dict]:
    def make_entry(rmse: object, val_rmse: object = None, **extra: object) -> dict:
        train = {
            "rmse": rmse,
            "mae": 2,
            "r2": "0.5",
            "early_predictions": 3,
            "cv_scores": [-4.0, -6, -11],
        }
        return {
            "train_results": train,
            "val_results": {} if val_rmse is None else {"rmse": val_rmse},
            **extra,
        }

    mixed = {
        "b": make_entry(1.5, 2.0, training_time_seconds=1e-7),
        "a.x y": make_entry(3, 2.0),
        "Z": make_entry(1.0),
        "failed": make_entry(1.0, 0.1, error=None),
        "texty": make_entry("1.0", 0.1),
        "no entry": 5,
    }
    unvalidated = {
        "worse": {"train_results": {"rmse": 1, "cv_scores": [-9.0]}},
        "better": make_entry(2.0),
    }
    unvalidated["foldless"] = {
        "train_results": {"rmse": 1, "cv_scores": []},
        "val_results": None,
    }
    valid_json = json.dumps({"results": mixed}, indent=2)
    tied_json = json.dumps(
        {
            "note": "hi",
            "z": {"rmse": 4, "mae": 1.5},
            "a": {"rmse": 4.0},
            "text": {"rmse": "1"},
        }
    )
    documents = [
        ("training", valid_json),
        ("training", json.dumps({"results": unvalidated})),
        ("training", valid_json[:-1]),
        ("training", valid_json + " trailing"),
        ("training", f"[{valid_json}]"),
        ("training", valid_json.replace('"', "'")),
        ("training", '{"results": []}'),
        ("Training", valid_json),
        ("training", None),
        ("evaluation", '{"old": {"rmse": 1.0, "mae": 1.0, "r2": 1.0}}'),
        ("evaluation", tied_json),
        ("evaluation", '{"cut": {"rmse": 0.5}, "off": {"rm'),
        ("evaluation", '{"twice": {"rmse": 0.5}}{"again": {"rmse": 0.4}}'),
        ("evaluation", '{"failed": {"error": "no memory"}}'),
        ("evaluation", ""),
    ]
    return [
        {"run_id": run_id, "run_kind": kind, "written_at": START, "body": body}
        for run_id, (kind, body) in enumerate(documents)
    ]


def model_terms() -> list[dict]:
    terms = [
        ("ridge_v2", "intercept", 0.0, 1.0, 60.0),
        ("ridge_v2", HPC_TEMPERATURE, 197.0, 2.0, -30.0),
        ("ridge_v2", FAN_MARGIN, 398.0, 0.0, -2.0),
        ("no_intercept", HPT_TEMPERATURE, 0.0, 1.0, 1.0),
        ("shared_name", "intercept", 3.0, 9.0, 100.0),
        ("outdated", "bleed_flow", 0.0, 1.0, 1.0),
        ("peeking", "rul", 0.0, 1.0, 1.0),
    ]
    return [
        dict(zip(("model_name", "feature", "center", "spread", "weight"), term))
        for term in terms
    ]


def model_nodes() -> list[dict]:
    nodes = [
        ("gappy", 0, 1, HPC_TEMPERATURE, 197.0, 6.0, 999.0),
        ("gappy", 0, 2, None, None, None, 150.0),
        ("gappy", 0, 3, FAN_MARGIN, 399.0, 2.0, None),
        ("gappy", 0, 7, None, None, None, 20.0),
        ("gappy", 0, 4, None, None, None, 999.0),
        ("gappy", 1, 1, HPT_TEMPERATURE, None, None, None),
        ("gappy", 1, 2, None, None, None, 1.5),
        ("gappy", 1, 3, None, None, None, 999.0),
        ("gappy", 2, 1, None, None, None, None),
        ("gappy", 3, 2, None, None, None, 999.0),
        ("shared_name", 0, 1, None, None, None, 100.0),
        ("ancient", 0, 1, "bleed_flow", 1.0, 1.0, None),
    ]
    columns = (
        "model_name",
        "tree_no",
        "node_no",
        "feature",
        "threshold",
        "gain",
        "contribution",
    )
    return [dict(zip(columns, node)) for node in nodes]


def advice_texts() -> list[dict]:
    """Return advice rows that omit the Warning tier."""
    return [
        {
            "tier": "Critical",
            "reason": "Worn",
            "advice": "Borescope it",
            "checklist": ["Ground", "Inspect"],
        },
        {"tier": "Safe", "reason": "Fine", "advice": "Fly on", "checklist": []},
        {"tier": "Unused", "reason": "?", "advice": "?", "checklist": ["?"]},
    ]
