"""Small synthetic test dataset covering edge cases missing from the sample tables.

Some lines and chunks are deliberately corrupted. The target grid has a finer latitude resolution than the source, has a
gap, includes the pole and has points exactly on source cell centres. Strips are misaligned across months, one year is
missing and another has no fires. Amounts are multiples of 1/8 so that ties are frequent and exact.
"""

import csv
import io
import random
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pyarrow.parquet as pq

from airledger.sources.inputs import input_path
from airledger.sources.release import ReleaseFiles
from airledger.vocabulary import FIRE_TYPES, INVENTORY_LABELS, SPECIES
from tests.support import make_arrow_table

NAN = float("nan")
BASE_TIMESTAMP = datetime(2024, 3, 9, 2, 30)

COUNTRIES = [
    "isr",
    "pse",
    "isr_pse",
    "srb (kosovo)",
    "aaa",
    "AAA",
    " bbb",
    'c,"c"',
    "#d",
    "global",
    "World",
    "",
    None,
]
SECTORS = [
    "Cars",
    "Cars ",
    "cars",
    "Kilns, large",
    'Lamps "wick"',
    "Café",
    "Café",
    "Heat",
    "NA",
    "",
    None,
]
UNITS = ["ktCO2"] * 8 + [
    "kt  C ",
    "kt",
    "tCO2",
    "Gg CO",
    " ktC",
    "KTC",
    "Mt C",
    "kg",
    "",
    None,
]
AMOUNTS = [0.0, -1.0, 0.125, 1.0, 1.0, 1.0, 2.0, 2.0, 3.5, 4096.0, NAN, None]

TARGET_LAT = [84.0, 84.75, 85.5, 87.0, 87.75, 88.5, 89.25, 90.0]
TARGET_LON = [-3.5 + 2.5 * step for step in range(14)]
FIRE_FILES = [
    *(
        f"fire/data_raw/BURN2.1s_{name}.hdf5"
        for name in ("1999", "2000", "2002", "2003_beta", "2004_beta")
    ),
    *(f"fire/incoming/BURN2.1s_{year}.hdf5" for year in (2003, 2005)),
]


def write_edge_case_tables(folder: str, **overrides: Sequence[Sequence]) -> None:
    """Write all input tables to ``folder``. ``overrides`` maps table names to replacement rows."""
    rng = random.Random(7)
    headers, lines = _generate_release(rng)
    invalid_paths = [
        "fire/data_raw/notes.hdf5",
        "fire/old_1999/BURN2.1s_99.hdf5",
        "fire/data_raw/BURN2.1s_2001.HDF5",
    ]
    tables = {
        "source_files": [
            (path, headers.get(path), BASE_TIMESTAMP)
            for path in [*headers, *FIRE_FILES, *invalid_paths]
        ],
        "inventory_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "inventory_values": _generate_values(rng),
        "inventory_fixes": _generate_fixes(rng),
        "sector_map": _SECTOR_MAP,
        "region_links": _REGION_LINKS,
        "fire_rasters": [
            (path, *strip)
            for path in FIRE_FILES
            for strip in _generate_fire_file(rng, path)
        ],
        "raster_chunks": _generate_chunks(rng),
        "raster_files": [],
        "grid_files": [],
        "grid_template": [
            (TARGET_LAT[i % 8], lon, 1) for i, lon in enumerate(TARGET_LON)
        ],
        "country_mask": _generate_mask(rng),
        "factor_lines": enumerate(_generate_factor_lines(rng), 1),
        "species_sheet": _SPECIES_SHEET,
    }
    for name, rows in (tables | overrides).items():
        pq.write_table(make_arrow_table(name, rows), input_path(folder, name))


_SECTOR_MAP = [
    ("Cars", "Transport"),
    ("Cars", "Transport"),
    ("Cars", None),
    ("Kilns, large", "Industry, heavy"),
    ('Lamps "wick"', "Homes"),
    ("Café", "Homes"),
    ("Heat", "Homes"),
    ("Heat", "Forest Burning"),
    ("Tides", "Power"),
    ("Tides", "Homes"),
    (None, "Power"),
]

_REGION_LINKS = [
    *((f"R{depth}", "deep", f"R{depth + 1}") for depth in range(9)),
    ("R9", "deep", "R4"),
    ("aaa", "deep", "R0"),
    ("aaa", "deep", "R7"),
    ("isr", "deep", "isr"),
    ("pse", "deep", "aaa"),
    ("isr_pse", "a/b c", "South"),
    ("isr_pse", "a/b c", "South"),
    ("isr_pse", "a/b c", "North"),
    ("aaa", "a/b c", None),
    ("global", "a/b c", "R0"),
    ("aaa", "", None),
    ("aaa", "long " * 80, "North"),
]

_SPECIES_SHEET = [
    ("C2H6 (ethane)", "y", 24.0, 30.0),
    ("C2H6(again (twice))", "y", 24.0, 30.0),
    ("C3H8", "y", 36.0, 0.0),
    ("C4H8  (butene)", "y", NAN, 56.0),
    ("C5H8 ", "y", 60.0, 68.0),
    ("C5H8", "Y", 60.0, 68.0),
    ("Two words (unmatched)", "y", 12.0, 24.0),
    ("CH4 (methane)", "n", 12.0, 16.0),
    (None, "y"),
]


def _format_csv_line(fields: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _labels(
    rng: random.Random,
    species: Sequence[str | None] = ("CO2", "CO2", "CH4", "N2O", "SO2", None),
) -> tuple:
    return tuple(map(rng.choice, (species, COUNTRIES, SECTORS, UNITS)))


def _generate_release(
    rng: random.Random,
) -> tuple[dict[str, str | None], list[tuple[str, str]]]:
    headers, lines = {}, []
    amounts = ["1", "2", "2.", ".5", "-0.25", "+1e1", "5E-1", "0", "", "NA", "NaN"]
    for em, path in ReleaseFiles().paths.items():
        columns = rng.sample(INVENTORY_LABELS, 4)
        years = rng.sample(range(1997, 2005), 5)
        headers[path] = _format_csv_line(
            [*columns, *(f"X{year}" for year in years)],
            rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        if em == "NH3":
            continue
        csv_lines = ["", headers[path], ",,,", ",,,,,,,,"]
        for invalid_amount in [None] * 60 + [
            "1d",
            " 1",
            "1,5",
            "Infinity",
            "0x1",
            "nan",
            "1e",
            ".",
            '"',
        ]:
            labels = dict(
                zip(
                    INVENTORY_LABELS,
                    _labels(rng, [em] * 12 + ["CO2", "SF6", None]),
                    strict=True,
                )
            )
            fields = [
                *map(labels.get, columns),
                *rng.choices(amounts, k=4),
                invalid_amount or rng.choice(amounts),
            ]
            csv_lines.append(
                _format_csv_line(
                    fields, rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
                )
            )
        lines += [
            (path, line) for line in [*csv_lines, *csv_lines[4:8], csv_lines[4] + ",1"]
        ]
    draft = ReleaseFiles("draft.v1").paths
    invalid_headers = [
        "em,country,sector,units",
        "em,em,sector,units,X2000",
        "em,country,sector,units,X2000,Y2000",
        None,
    ]
    headers |= dict(
        zip(
            draft.values(),
            [*invalid_headers, "units,sector,country,em,Y2003,X2001"],
            strict=False,
        )
    )
    lines += [
        (draft["CO2"], "CO2,aaa,Cars,ktCO2,1"),
        ("inventory/unlisted.csv", ""),
        (draft["BC"], "BC,aaa,Cars,kt"),
    ]
    lines += [(draft["SO2"], "SO2,aaa,Cars,ktSO2,1")]
    return headers, lines


def _generate_values(rng: random.Random) -> Iterator[tuple]:
    for series in range(250):
        labels = _labels(rng)
        reported_at = BASE_TIMESTAMP - timedelta(days=rng.randrange(300))
        for year in rng.sample([*range(1996, 2005), 2007], rng.randrange(1, 11)):
            row = (
                (series - 20) * 2**40,
                year,
                *labels,
                rng.choice(AMOUNTS),
                reported_at,
            )
            yield from [row] * rng.choice([1, 1, 1, 1, 2, 3])


def _generate_fixes(rng: random.Random) -> Iterator[tuple]:
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-0.5, 0, 86_400, 86_400.000001, 86_400 * 45.5)
    ]
    for fix_id in rng.sample(range(1000), 200):
        key = (rng.randrange(-22, -8) * 2**40, rng.randrange(1998, 2003))
        op = rng.choice(["set", "set", "set", "delete", "SET", None])
        issued_at = BASE_TIMESTAMP + timedelta(
            hours=rng.choice([-2.5, 0, 24, 24 * 23 - 2.5, 24 * 100])
        )
        row = (
            fix_id,
            *key,
            op,
            *_labels(rng),
            rng.choice(AMOUNTS),
            issued_at,
            issued_at + rng.choice(delays),
        )
        yield from [row] * rng.choice([1, 1, 2])


def _generate_fire_file(rng: random.Random, path: str) -> Iterator[tuple]:
    for iy, ix0 in product(range(6), (0, 16)):
        yield "lat", iy, ix0, [89.5 - iy] * 16
        yield "lon", iy, ix0, [-3.5 + ix0 + i for i in range(16)]
        yield "ancill/grid_cell_area", iy, ix0, [
            1024.0 * (iy + 1) + i % 2 for i in range(16)
        ]

    def generate_strip(*choices: float) -> list[float | None]:
        return rng.choices([*choices * 15, NAN, None], k=16)

    for month, iy in product([] if "2004" in path else (1, 2, 7, 12), range(6)):
        for ix0 in [8] if month == 7 else rng.choice([[], [0], [16], [0, 16]]):
            group = f"emissions/{month:02}"
            yield f"{group}/DM", iy, ix0, generate_strip(
                0.0, 0.0, 0.0, 0.125, 0.5, 1.0, 1.0, -(2.0**-20)
            )
            yield f"{group}/C", iy, ix0, generate_strip(0.0, 0.0, 64.0, 500.0)
            yield f"{group}/small_fires/DM", iy, ix0, generate_strip(1.0)
            if "beta" not in path:
                yield f"burned_area/{month:02}/burned_fraction", iy, ix0, generate_strip(
                    0.0, 0.0, 0.25
                )
            for variable, fire_type in product(
                ["DM", "C"] if "beta" in path else ["DM"], FIRE_TYPES
            ):
                shares = (
                    generate_strip(0.0, 0.25, 0.5, 0.5)
                    if rng.random() < 0.5
                    else [0.0] * 16
                )
                yield f"{group}/partitioning/{variable}_{fire_type}", iy, ix0, shares


def _generate_chunks(rng: random.Random) -> Iterator[tuple]:
    def make_payload(n_values: int = 36) -> bytes:
        return zlib.compress(
            np.array(rng.choices([0.0, 0.1, 7.0, NAN], k=n_values), "<f4").tobytes()
        )

    corrupted = [
        None,
        b"",
        make_payload()[:-3],
        make_payload()[:-4] + bytes(4),
        make_payload(35),
        make_payload(37),
    ]
    payloads = [
        make_payload(),
        zlib.compress(bytes(144)),
        *corrupted,
        *(make_payload() for _ in range(8)),
    ]
    locations = product(
        ["fire/data_raw/BURN2.1s_2000.hdf5", FIRE_FILES[-2]],
        ("01", "07"),
        (0, 3),
        (2, 14),
    )
    for chunk_id, ((path, month, iy0, ix0), payload) in enumerate(
        zip(locations, payloads, strict=True)
    ):
        yield from [
            (chunk_id, path, f"biosphere/{month}/NPP", iy0, ix0, 3, 12, payload)
        ] * (1 + chunk_id % 2)


def _generate_mask(rng: random.Random) -> Iterator[tuple]:
    for lat, lon in product(TARGET_LAT, TARGET_LON[:10]):
        for iso in rng.sample(
            ["isr", "pse", "aaa", "bbb", 'c,"c"', " E\\e "],
            rng.choice([0, 0, 1, 1, 2, 3]),
        ):
            yield iso, lat, lon, rng.choice([0.0, 0.5, 0.5, 1.0, 1.0, NAN, None])
    yield "off", 85.5 + 1e-9, -3.5, 1.0


def _generate_factor_lines(rng: random.Random) -> Iterator[str]:
    yield from [
        "# SPECIE is the marker of line 16",
        *["#"] * 14,
        "# SPECIE SAVA BORF TEMF DEFO PEAT\tAGRI",
        "",
    ]
    yield "DM 1000 1000 500 1000 1000 1024"
    yield "\tC 500 500 250 400 512 512 # carbon"
    for species in [*SPECIES, "C2H6", "C3H8", "C4H8", "C5H8"]:
        yield "  ".join([species, *(f"{rng.uniform(0.1, 90):.3e}" for _ in FIRE_TYPES)])
