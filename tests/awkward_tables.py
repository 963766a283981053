"""Copies of the small test tables with synthetic hot keys and edge-case values injected."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.tables import CORE_FEATURES

NAN = float("nan")

# Strings that sort differently by code point than by UTF-16 code unit, plus strings that need quoting.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "nan",
    None,
    "\U0001f600",
    "Ｍ",
    "é",
    "é",
    "it's",
    "back\\slash",
    "${x}",
    "10",
    "9",
]

EDGE_CASE_NUMBERS = [
    "+640",
    "507.",
    ".5",
    "1.2e3",
    " 12 ",
    "-0",
    "1E-400",
    "007",
    ">1700",
    "612,4",
    "1d",
    "1f",
    "0x1p3",
    "1_000",
    "١٢",
    "",
    " ",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    ".",
    "+",
    "1e",
    "1.2.3",
    "\t5",
    "5\t",
    "1 2",
    "9" * 400,
]

# Deliberately malformed CSV files. None marks a skipped line number.
EDGE_CASE_FILES = {
    -1: [
        "rid,target_2yr,age,diagnosis",
        *(f"{text},{text},{text},{text}" for text in EDGE_CASE_NUMBERS),
    ],
    -2: [None, "rid,target_2yr", "1,1", ""],
    -3: ["   ", "1,1", "x"],
    -4: ['rid,"target_2yr', "1,1"],
    -5: ["target_2yr"],
    -6: [
        '"a ""b""",,target_2yr,target_2yr,AGE,diagnosis',
        '1,2,1e0,0,3,"x, ""y"""',
        ',,"NA",,," NA"',
        '"",""',
        ",,,,,,",
    ],
    -7: [
        "target_2yr,diagnosis",
        '1,a"b',
        '1,"a"b',
        '1, "a"',
        '1,"a" ',
        '1,"""',
        '1,""""',
        "\t",
        '"1",',
        "-0.0,\\",
    ],
    -8: [
        "rid,target_2yr,wide",
        "9223372036854775807,1,9223372036854775808",
        "-9223372036854775808,0,1",
        " +5 ,0,2",
    ],
    -9: [
        "target_2yr,diagnosis",
        '1,"' + 'long ""text"", ' * 5_000 + '"',
        "0," + "x" * 60_000,
        '"",' * 20_000,
    ],
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Inject edge cases and write each table, in random row order, as a multi-file Parquet directory."""
    rng = np.random.default_rng(7)
    mutators = {
        "core_visits": _add_visit_edge_cases,
        "extended_visits": _add_wide_visit_edge_cases,
        "export_lines": _add_file_edge_cases,
        "incoming_visits": _add_message_edge_cases,
        "outcome_reports": _add_report_edge_cases,
        "holdout_scores": _add_score_edge_cases,
        "stored_models": None,
        "stored_features": None,
        "stored_nodes": None,
    }
    for name, mutate in mutators.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if mutate:
            mutate(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part, indices in enumerate(np.array_split(rng.permutation(len(rows)), 3)):
            part_table = pa.Table.from_pylist(
                [rows[index] for index in indices], table.schema
            )
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _add_visit_edge_cases(rows: list[dict]) -> None:
    for row in rows[::3]:
        row.update(dict.fromkeys(CORE_FEATURES), rid=5)
    for row, text in zip(rows[1::3], EDGE_CASE_TEXTS * 2):
        row.update(ptgender=text, age=NAN, faq=-0.0, rid=None)
    for row, row_id in zip(rows[2::3], (-1, -2, 0, 5, 2**63 - 1, -(2**63))):
        row.update(row_id=row_id, rid=None, target_2yr=1.0)


def _add_wide_visit_edge_cases(rows: list[dict]) -> None:
    _add_visit_edge_cases(rows)
    for row in rows[1::3]:
        row.update(site="largest")
    for row, text in zip(rows[2::3], EDGE_CASE_NUMBERS * 2):
        row.update(abeta=text, tau=text + "\n")
    for row, text in zip(rows[::3], EDGE_CASE_TEXTS * 3):
        row.update(site=text, visit_note="same start " * 2_000 + (text or ""))


def _add_file_edge_cases(rows: list[dict]) -> None:
    files = {
        **EDGE_CASE_FILES,
        -10: ["age,target_2yr", *(f"{n},{n % 3}" for n in range(200))],
    }
    for file_id, lines in files.items():
        numbered_lines = enumerate(lines, 1)
        rows += [
            {"file_id": file_id, "line_no": n, "line_text": text}
            for n, text in numbered_lines
            if text is not None
        ]


def _add_message_edge_cases(rows: list[dict]) -> None:
    base_row = rows[0]
    for n, text in enumerate(EDGE_CASE_TEXTS * 8):
        recorded_at = base_row["recorded_at"] if n % 2 else None
        overrides = {"message_id": -n, "row_id": -(n % 3), "recorded_at": recorded_at}
        rows.append({**base_row, **overrides, "ptgender": text, "moca": NAN})
    rows += [rows[5]] * 100


def _add_report_edge_cases(rows: list[dict]) -> None:
    for n, target in enumerate([9.0, NAN, None, -0.0, 1.0] * 20):
        rows.append(
            {
                **rows[0],
                "report_id": -n,
                "row_id": (0, -1, None)[n % 3],
                "target_2yr": target,
            }
        )


def _add_score_edge_cases(rows: list[dict]) -> None:
    rng = np.random.default_rng(11)
    row_ids = sorted({row["row_id"] for row in rows})
    for n, row_id in enumerate(row_ids):
        label = int(rng.random() < 0.3)
        scores = {
            "Smooth": (rng.random() + 0.3 * label) / 1.3,
            "smooth": 0.5 + 1e-5 * (rng.random() + 0.5 * label),
            "tied": (-0.0, 0.0, 0.5, 1.0, NAN, None, 1.5)[n % 7],
            "perfect": float(label),
        }
        for model, score in scores.items():
            logged_label = 1 - label if model == "tied" and n % 10 == 0 else label
            key = {"run_id": -1, "model": model, "row_id": row_id}
            rows.append(
                {
                    **rows[n],
                    **key,
                    "label": logged_label,
                    "prediction": n % 2,
                    "score": score,
                }
            )
    rows += [rows[-1]] * 50
