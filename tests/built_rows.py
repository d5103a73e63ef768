"""Small sales tables built by the tests, with the awkward rows real snapshots carry.

The rows are made up for the tests: prices follow a known rule of model year and odometer so
that a price model has something to learn, one dealer holds a third of all rows, and a few rows
carry NULLs, a zero market value or repeat another row exactly.
"""

from __future__ import annotations

import os

import numpy as np

from gavel.schema import SALES_COLUMNS, SALES_SCHEMA

MAKES = ["Ford", "Kia", "Nissan", "BMW", "Honda"]
MODELS = {"Ford": ["Fusion", "Escape"], "Kia": ["Sorento", "Optima"], "Nissan": ["Altima"],
          "BMW": ["3 Series"], "Honda": ["Accord", "Civic"]}
BODIES = ["Sedan", "SUV", "Van", None]
COLORS = ["black", "white", "silver", "red", None]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def sales_rows(n: int = 3000, seed: int = 7) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        make = MAKES[int(rng.integers(len(MAKES)))]
        model = MODELS[make][int(rng.integers(len(MODELS[make])))]
        year = int(rng.integers(2003, 2016))
        odometer = int(rng.integers(1000, 200000))
        condition = float(round(rng.uniform(1.0, 5.0), 1))
        mmr = int(2000 + (year - 2000) * 1500 - odometer * 0.03 + rng.normal(0, 500))
        mmr = max(mmr, 500)
        price = int(mmr * rng.uniform(0.7, 1.3))
        seller = "hot dealer" if i % 3 == 0 else f"dealer {int(rng.integers(40))}"
        sale_year = int(rng.integers(2014, 2016))
        saledate = (
            f"{DAYS[i % 7]} {MONTHS[i % 12]} {1 + i % 28:02d} {sale_year} "
            f"{i % 24:02d}:{i % 60:02d}:00 GMT-0800 (PST)"
        )
        rows.append((
            year, make, model, "Base", BODIES[i % len(BODIES)], "automatic",
            f"vin{i % (n // 2):06d}", ["ca", "fl", "tx"][i % 3], condition, odometer,
            COLORS[i % len(COLORS)], "black", seller, mmr, price, saledate,
        ))
    odd = [
        (2012, None, None, None, None, None, None, "ca", None, None, None, None, "odd dealer",
         None, None, None),
        (2012, "Ford", "Fusion", None, "Sedan", None, "vinodd1", "ca", 3.0, 50000, "red", None,
         "odd dealer", 0, 9000, "Tue Feb 30 2015 10:00:00 GMT-0800 (PST)"),
        (2011, "Kia", "Optima", None, "sedan", None, "vinodd2", "fl", None, 70000, None, None,
         "odd dealer", 11000, 10500, "Wed January 07 2015 09:30:00 GMT-0800 (PST)"),
    ]
    rows.extend(odd)
    rows.extend(rows[:25])  # exact repeats of earlier rows
    return rows


def write_sales(spark, folder: str, rows: list[tuple] | None = None) -> str:
    """Write the built rows as the sales table of a new data folder and return the folder."""
    df = spark.createDataFrame(rows if rows is not None else sales_rows(), SALES_SCHEMA)
    df.select(*SALES_COLUMNS).write.mode("overwrite").parquet(
        os.path.join(folder, "auction_sales.parquet")
    )
    return folder
