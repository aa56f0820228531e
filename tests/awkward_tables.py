"""Small test tables covering edge cases. All data, including the malformed files, is synthetic."""

import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pedalcast.schema import (
    COUNT_COLUMN,
    CSV_HEADERS,
    FEED_MEASURE_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
)

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
CSV_HEADER_LINE = ",".join(CSV_HEADERS.values())
VALID_CSV_LINE = "01/03/2023,38,0,5.3,61,0.8,2000,-1.6,0,0,0,Spring,No Holiday,Yes"
NOON = datetime(2023, 3, 1, 12)


def write_tables(output_dir):
    """Write all eight tables to ``output_dir`` as Parquet."""
    rng = np.random.default_rng(7)
    history = _make_history_rows(rng)
    tables = {
        "hourly_demand": history,
        "demand_archive": _make_archive_rows(history),
        "rental_feed": _make_feed_rows(rng, history),
        "rental_files": _make_delivery_rows(history),
        "forecast_log": _make_forecast_rows(rng),
        "saved_params": _make_settings_rows(),
        "glm_terms": _make_glm_terms(),
        "tree_nodes": _make_tree_nodes(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        if "hour" in table.column_names:
            hour = table["hour"].cast(
                pa.int32() if name == "rental_feed" else pa.int16()
            )
            table = table.set_column(table.column_names.index("hour"), "hour", hour)
        pq.write_table(table, output_dir / f"{name}.parquet")


def _random_choice(rng, choices):
    return choices[rng.integers(len(choices))]


def _make_history_rows(rng):
    """Build hourly demand rows. System 1 is large, 2 has no solar readings, 3 has zero rentals,
    4 has a constant rental count, 5 is always closed, and 6 has a single row."""
    rows_per_system = {1: 900, 2: 300, 3: 60, 4: 60, 5: 20, 6: 1}
    rows = []
    for system_id, n_rows in rows_per_system.items():
        for k in range(n_rows):
            hour = k % 24
            temperature = round(rng.normal(12, 9), 1)
            rain = round(rng.exponential(2), 1) if rng.random() < 0.1 else 0.0
            mean = math.exp(3 + temperature / 25 - math.cos(hour / 3.8) - (rain > 0))
            count = {3: 0, 4: 7, 5: 0}.get(
                system_id, int(rng.poisson(mean * rng.gamma(8, 1 / 8)))
            )
            measures = [temperature, float(rng.integers(20, 99)), rng.random() * 6]
            measures += [
                min(2000.0, round(rng.normal(1900, 400))),
                temperature - rng.random() * 9,
            ]
            measures += [
                None if system_id == 2 else round(max(0.0, rng.normal(0.3, 1)), 2),
                rain,
            ]
            measures += [0.5 if system_id == 1 and rng.random() < 0.05 else 0.0]
            measures = [
                _random_choice(rng, NON_FINITE_VALUES) if rng.random() < 0.04 else m
                for m in measures
            ]
            rows.append(
                {
                    "obs_id": len(rows) * 3 - 50,
                    "system_id": system_id,
                    "zone_id": 100 * system_id + k // 96,
                    "date": date(2021, 3, 1) + timedelta(days=k // 24 * 17 + system_id),
                    COUNT_COLUMN: count,
                    "hour": hour,
                    **dict(zip(MEASURE_COLUMNS, measures, strict=True)),
                    "seasons": _random_choice(
                        rng, ["Winter"] * 5 + ["Summer"] * 5 + ["winter", "", None]
                    ),
                    "holiday": _random_choice(
                        rng,
                        ["No Holiday"] * 12
                        + ["Holiday"] * 3
                        + ["no holiday", "Fête.`1", None],
                    ),
                    "functioning_day": "No" if system_id == 5 else "Yes",
                }
            )
    overrides = [
        {},
        {},
        {"hour": 24},
        {"hour": -1},
        {COUNT_COLUMN: -900},
        {"rainfall": -1.0},
    ]
    overrides += [{"temperature": -0.0}, {"temperature": 0.0}, {"wind_speed": 60.0}]
    overrides += [{"functioning_day": label} for label in ("yes", "Yes ", None)]
    revised_rows = [
        rows[k // 2] | override | {"obs_id": 2**40 + k}
        for k, override in enumerate(overrides)
    ]
    return rows + revised_rows


def _make_archive_rows(history):
    date_texts = [
        None,
        "",
        "2021-02-29",
        " 2020-05-01",
        "2020-5-1",
        "2020-05-01 00:00:01",
    ]
    date_texts += ["2020-05-01\n", "0000-01-01", "2020-02-29", "2020-02-29 00:00:00"]
    date_texts += [row["date"].isoformat() for row in history[len(date_texts) :]]
    return [
        {
            "archive_id": row["obs_id"],
            "system_id": row["system_id"],
            "zone_id": row["zone_id"],
        }
        | {"date_text": date_text}
        | {
            name: row[name]
            for name in (COUNT_COLUMN, "hour", *MEASURE_COLUMNS[:4], *LABEL_COLUMNS)
        }
        for row, date_text in zip(history, date_texts, strict=True)
    ]


def _make_feed_rows(rng, history):
    def make_record(record_id, row):
        day = row["date"] + timedelta(days=int(rng.random() < 0.3))
        return {
            "record_id": record_id,
            "system_id": row["system_id"],
            "zone_id": row["zone_id"],
            "received_at": NOON + timedelta(hours=6 * int(rng.integers(5))),
            "date_text": _random_choice(
                rng, [f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"]
            ),
            COUNT_COLUMN: row[COUNT_COLUMN],
            "hour": row["hour"],
            **{
                feed_name: row[name] for name, feed_name in FEED_MEASURE_COLUMNS.items()
            },
            **{name: row[name] for name in LABEL_COLUMNS},
            "remark": _random_choice(
                rng, [None, None, "", "\N{BICYCLE}", "\N{FULLWIDTH TILDE}"]
            ),
        }

    rows = [
        make_record(k, _random_choice(rng, history[:150] + history[-90:]))
        for k in range(400)
    ]
    date_texts = [
        "29/2/2024",
        "29/02/2100",
        "31/04/2023",
        "0/1/2023",
        "1/1/23",
        " 1/1/2023",
        None,
    ]
    date_texts += [
        "1/1/2023\n",
        "001/1/2023",
        "1/1/0000",
        "\N{ARABIC-INDIC DIGIT ONE}/1/2023",
    ]
    overrides = [{"date_text": text} for text in date_texts] + [
        {"hour": h} for h in (None, 24, 65536)
    ]
    overrides += [
        {COUNT_COLUMN: None},
        {COUNT_COLUMN: -1, "hour": -1, "date_text": "", "rainfall_mm": None},
    ]
    padded_labels = ["\tWinter\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE} ", "a b\n"]
    padded_labels += ["\N{ZERO WIDTH SPACE}"]
    overrides += [
        {"seasons": label, "functioning_day": " Yes\t"} for label in padded_labels
    ]
    valid_record = rows[0] | dict.fromkeys(FEED_MEASURE_COLUMNS.values(), 1.0)
    rows += [
        valid_record | override | {"record_id": 1000 + k}
        for k, override in enumerate(overrides)
    ]
    return rows + rows[::7] + rows[::21]


def _make_delivery_rows(history):
    reordered = [
        ",".join(reversed(line.split(",")))
        for line in (CSV_HEADER_LINE, VALID_CSV_LINE)
    ]
    quoted = [
        ",".join(f'"{field}"' for field in line.split(","))
        for line in (CSV_HEADER_LINE, VALID_CSV_LINE)
    ]
    remark = '"' + 'a ""b"", é ' * 3000 + '"'
    csv_texts = [
        "",
        "\n\r\n",
        CSV_HEADER_LINE,
        f"\n\r\n{CSV_HEADER_LINE}\r\n\r\n{VALID_CSV_LINE}\r\n{VALID_CSV_LINE}\r\n",
        "\n".join(reordered),
        "\n".join(quoted),
        CSV_HEADER_LINE.replace(",", "\N{NO-BREAK SPACE},\t")
        + f"\n{VALID_CSV_LINE},surplus,fields",
        f'{CSV_HEADER_LINE},Remark,Hour,,Zone,Zone\n{VALID_CSV_LINE},{remark},99\n{VALID_CSV_LINE},""\n{VALID_CSV_LINE},6" deep\n{VALID_CSV_LINE}',
        f"{CSV_HEADER_LINE.replace('Hour', 'hour')}\n{VALID_CSV_LINE}",
        f"{CSV_HEADER_LINE}\n{VALID_CSV_LINE}\n{VALID_CSV_LINE[:20]}",
        f"{CSV_HEADER_LINE}\n{VALID_CSV_LINE}\n \n",
        f"{CSV_HEADER_LINE}\n{VALID_CSV_LINE.replace('Spring,No Holiday', ' Spring ,')}",
    ]
    replacements = [
        ("5.3", text)
        for text in ("NaN", "inf", "1e999", "1f", "0x1p3", " +.5e1 ", "5.", "")
    ]
    replacements += [
        (",38,", f",{text},") for text in ("-1", "38.0", " +38 ", "9" * 19, "1e2")
    ]
    replacements += [(",38,0,", f",38,{text},") for text in ("24", "2147483648", "07")]
    replacements += [
        ("01/03/2023", text) for text in ("1/3/2023", "30/02/2023", "01/03/2023 ")
    ]
    csv_texts += [
        f"{CSV_HEADER_LINE}\n{VALID_CSV_LINE}\n{VALID_CSV_LINE.replace(*pair)}\n{VALID_CSV_LINE.replace(*pair)}"
        for pair in replacements
    ]
    complete_rows = [
        row
        for row in history[:900]
        if all(map(_is_finite, map(row.get, MEASURE_COLUMNS)))
    ]
    csv_texts += [
        "\n".join([CSV_HEADER_LINE, *map(_to_csv_line, complete_rows[k::3])])
        for k in range(3)
    ]
    contents = [text.encode("latin-1") for text in csv_texts] + [
        f"{CSV_HEADER_LINE}\n{VALID_CSV_LINE}".encode()
    ]
    return [
        {
            "file_id": k,
            "system_id": k // 2,
            "zone_id": k % 5,
            "file_name": f"zone {k % 9}+a.csv",
        }
        | {"received_at": NOON, "csv_bytes": content}
        for k, content in enumerate(contents)
    ]


def _is_finite(value):
    return value is not None and math.isfinite(value)


def _to_csv_line(row):
    values = [
        row[name] for name in (COUNT_COLUMN, "hour", *MEASURE_COLUMNS, *LABEL_COLUMNS)
    ]
    return ",".join(
        [f"{row['date']:%d/%m/%Y}", *["" if v is None else str(v) for v in values]]
    )


def _make_forecast_rows(rng):
    def make_forecast(forecast_id, model, actual, predicted):
        zone_id = int(rng.integers(4))
        return {
            "forecast_id": forecast_id,
            "model": model,
            "system_id": zone_id // 2,
            "zone_id": zone_id,
            "date": date(2023, 3, int(rng.integers(1, 4))),
            "hour": int(rng.integers(8)),
            "actual": actual,
            "predicted": predicted,
            "logged_at": NOON + timedelta(hours=int(rng.integers(2))),
        }

    cases = [
        (
            _random_choice(rng, ["glm", "glm", "trees", "trees", "GLM"]),
            (
                _random_choice(rng, [None, -2, 0])
                if rng.random() < 0.15
                else int(rng.integers(90))
            ),
            (
                _random_choice(rng, [*NON_FINITE_VALUES, 0.0, -1.0])
                if rng.random() < 0.15
                else rng.random() * 90
            ),
        )
        for _ in range(600)
    ]
    cases += (
        [("perfect", 3, 3.0)] * 9 + [("flat", 3, 4.0)] * 9 + [("broken", None, 1.0)] * 2
    )
    rows = [
        make_forecast(k, *case) for k, case in enumerate([*cases, ("single", 1, 2.0)])
    ]
    return rows + rows[::11]


def _make_settings_rows():
    glm_params = {"model__alpha": 0.05, "model__l1_ratio": 0.5}
    tree_params = {
        "model__learning_rate": 0.2,
        "model__n_estimators": 12,
        "model__num_leaves": 6,
    }
    return [
        {"model": m, "params": json.dumps(p)}
        for m, p in (("glm", glm_params), ("trees", tree_params))
    ]


def _make_glm_terms():
    terms = [
        ("intercept", 9.0, 0.5, 0.25, 1.5),
        ("temperature", 11.0, 12.0, 9.0, 0.4),
        ("humidity", 50.0, 50.0, 20.0, 0.0),
        ("solar_radiation", 0.1, 0.0, 0.0, 0.1),
        ("hour_sin", 0.0, 0.0, 0.7, 0.1),
        ("hour_cos", 0.0, 0.0, 0.7, -0.7),
        ("rain_binary", 0.0, 0.0, 1.0, -1.0),
        ("holiday_No Holiday", 0.8, 0.0, 1.0, 0.2),
        ("holiday_Holiday", 2.0, 1.0, 4.0, 0.3),
        ("rainfall", 3.0, 0.0, 1.0, -0.01),
    ]
    columns = ("feature", "fill_value", "center", "spread", "coefficient")
    return [dict(zip(columns, term, strict=True)) for term in terms]


def _make_tree_nodes():
    """Build tree nodes. Tree 2 is missing a child, 5 splits on an unknown feature, 7 has no root,
    8 has an unreachable node, and 9 is a chain of forty splits."""
    nodes = [
        (0, 1, None, 0.0, False, 3.0),
        (1, 1, "temperature", 12.0, True, 0.0),
        (1, 2, "hour_cos", 0.1, False, 0.0),
        (1, 3, "holiday_No Holiday", 0.5, False, 0.0),
        *[
            (1, k, None, 0.0, False, value)
            for k, value in zip(range(4, 8), (0.5, -1, 0.2, 0.3))
        ],
        (2, 1, "rain_binary", 0.0, False, 9.0),
        (2, 3, None, 0.0, False, -0.8),
        (5, 1, "rainfall", 0.0, False, 0.0),
        (5, 2, None, 0.0, False, 5.0),
        (5, 3, None, 0.0, False, 0.01),
        (7, 2, None, 0.0, False, 5.0),
        (8, 1, None, 0.0, False, -0.02),
        (8, 2, None, 0.0, False, 5.0),
    ]
    for depth in range(40):
        nodes.append((9, 2**depth, "humidity", 98.0 - 2 * depth, depth < 5, 0.0))
        nodes.append((9, 2 ** (depth + 1) + 1, None, 0.0, False, depth / 200))
    columns = (
        "tree_no",
        "node_no",
        "feature",
        "threshold",
        "missing_left",
        "leaf_value",
    )
    return [dict(zip(columns, node, strict=True)) for node in reversed(nodes)]
