"""Generate small source tables in which nearly every row covers an edge case.

All values are synthetic, including the malformed dates and feed lines. They are sampled from short
lists so that ties, duplicates, amounts that net to zero and boundary dates all occur.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.periods import month_ends

HOT_CUSTOMER = "09100457"
REGISTERED = [
    HOT_CUSTOMER,
    "",
    "É1",
    "😀",
    "Ａ",
    *(f"{number:03}" for number in range(22)),
]
CUSTOMERS = [HOT_CUSTOMER] * 14 + REGISTERED + [None, None, " 001", "unlisted"]
PARENTS = REGISTERED + [None, "unlisted"] * 2

# One month is omitted entirely, and the dates that jobs treat specially are oversampled.
PERIODS = [
    day for day in month_ends("2022-10-31", "2025-02-28") if day != date(2023, 5, 31)
] + 4 * [
    date(2023, 9, 30),
    date(2023, 12, 31),
    date(2024, 9, 30),
    date(2024, 12, 31),
]
OFF_CYCLE = [
    "2023-01-01",
    "2023-09-29",
    "2023-12-01",
    "2024-01-01",
    "2024-10-01",
    "2024-12-30",
]
MALFORMED = [
    "",
    "  ",
    " 2024-12-31",
    "2024-12-31 ",
    "2024-11-30\n",
    "2024-06",
    "2024-6-30",
    "2023-02-29",
    "20241231",
]
DATE_TEXTS = (
    [day.isoformat() for day in PERIODS] * 2
    + OFF_CYCLE
    + MALFORMED
    + ["2024-09-30 00:00:00", "\t", None]
)

AMOUNTS = [
    None,
    None,
    0.0,
    0.1,
    0.2,
    -0.3,
    -0.1,
    0.3,
    100.0,
    -100.0,
    1234.56,
    19.99,
    9_876_543.21,
]
RATES = [None, 0.0, 0.75, 0.75, 0.75, 0.813614, 0.813614, 1.229084, -0.5]
CATEGORIES = (
    ["deposits"] * 6
    + ["loans"] * 5
    + ["brokered deposits", "syndicated loans", "Deposits", " loans", None]
)
PRODUCTS = ["Chequing", "chequing", "Épargne", "Loan, fixed", "", "😀", "Ａ", None]
CURRENCIES = (
    ["CAD"] * 4 + ["USD"] * 3 + ["EUR", " eur ", "usd", "CAD\t", "NZD", "JPY", None]
)
FLAGS = ["Y", "n", " Yes ", "NO", "1", "0", "", "?", "y\t", None]
LEVELS = {
    "lvl1_prod_dsc": CATEGORIES,
    "lvl2_prod_dsc": [
        "Term",
        "Term",
        " term ",
        "Non-Revolving",
        "REVOLVING",
        "a|b",
        "a",
        None,
    ],
    "lvl3_prod_dsc": ["ÉPARGNE", "épargne", "b|c", "c", "c\t", None],
    "lvl4_prod_dsc": ["Default_Value", "", None],
}
FACILITY_DATES = [
    None,
    *(date(2021, 12, 20) + timedelta(days=days) for days in (0, 3, 4, 10, 17, 30, 45)),
]

# Timestamps at and around midnight UTC, to expose time zone and boundary comparison bugs.
INSTANTS = [
    datetime(year, month, day, tzinfo=timezone.utc) + timedelta(microseconds=offset)
    for year, month, day in [
        (2022, 1, 1),
        (2023, 12, 31),
        (2024, 1, 1),
        (2024, 3, 1),
        (2024, 10, 1),
        (2025, 6, 1),
    ]
    for offset in (-1, 0, 1, 43_200_000_000)
]

FEED_FIELDS = [
    ["7", "0012", " 35 ", "9" * 18] * 4 + ["9" * 19, "", "-4", "١٢", "7\t"],
    ["2025-03-31", " 2025-04-30 ", "2025-04-02"] * 4 + ["2025-02-30", "2025-4-30", ""],
    ["001", ' "002"', "\t"] * 3 + ["  "],
    ["deposits", " Loans ", ""],
    ["Épargne", ""],
    ["CAD", "usd", " "],
    ["5", "-5.00", " 0.1 ", "", "9" * 15] * 4
    + ["9" * 16, "$5.00", "5,00", "NaN", "5.", ".5", "+5", "5e0"],
    ["0.75", "", "1"] * 4 + ["0.75\n", "x", "0.75|extra"],
]

_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int64(),
    float: pa.float64(),
    date: pa.date32(),
    datetime: pa.timestamp("us", tz="UTC"),
}


def generate_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    """Generate all source tables, keyed by table name."""
    rng = Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]

    def add_ids(rows: list[dict], id_column: str) -> list[dict]:
        return [{id_column: index, **row} for index, row in enumerate(rows)]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 10
        return rng.sample(rows, len(rows))

    def generate_wide_rows(
        count: int, num_months: int, **extra_columns: list
    ) -> list[dict]:
        amounts = [amount for amount in AMOUNTS if amount is not None] * 2 + [None]
        columns = {
            f"sum_credit_trans{month}": amounts for month in range(1, num_months + 1)
        }
        return add_duplicates(
            generate_rows(
                count,
                uen=CUSTOMERS,
                rpt_prd_end_dt=DATE_TEXTS,
                **columns,
                **extra_columns,
            )
        )

    accounts = generate_rows(
        900,
        rpt_prd_end_dt=PERIODS,
        uen=CUSTOMERS,
        **LEVELS,
        prod_nm=PRODUCTS,
        prod_id=[1, 1, 1, 1, 1, 1, 2, 2, 2, 3, 4, 5, 6, 7, 8, None],
        prod_cd=["A"] * 12 + ["b", None],
        ccy=CURRENCIES,
        balance=AMOUNTS,
        txn_vol=AMOUNTS,
        exg_rate_val=RATES,
        ac_tp_cd=["D", "T", "L", "L", "S", "d", None],
        int_rate_tp=["fixed", None],
        src_stm_cd=["DDA"] * 12 + ["LNS", None],
        src_trnst_nbr=[1] * 10 + [2, 3, None],
        src_resp_node_dept_id=[1, 2, None],
        rsk_tp_id=[9] * 8 + [2, 10, None],
        fcy_rsk_tp_id=[3, 5, None],
        rvlvr_ind=[0, 1, 1, None],
        original_auth_amt=[None, 0.0, 0.3, 100.0, 5000.0],
        tsys_corp_limit=[None, 0.0, 100.0],
        fcy_id=[None] * 100 + [1, 2] * 100 + list(range(3, 300)),
        comc_prod_nm=["Line", "Term", None],
        bank_approved_dt=FACILITY_DATES[:5],
        cust_acceptance_dt=FACILITY_DATES[:1] + FACILITY_DATES[2:6],
        fcy_open_dt=FACILITY_DATES[:1] + FACILITY_DATES[3:],
        ac_open_dt=[None, date(2020, 2, 29), date(2024, 6, 15)],
        maturity_dt=[None, date(2024, 6, 30), date(2199, 12, 31)],
        **dict.fromkeys(
            [
                "rlvr_ind",
                "amortizing_ind",
                "rdm_ind_mech",
                "renew_ind_mech",
                "new_ind_ips",
            ],
            FLAGS,
        ),
    )
    for row in accounts:
        # Most accounts belong to a single customer; a few are shared with the next customer, linking the two.
        customer_index = CUSTOMERS.index(row["uen"])
        row["acct_id"] = 3 * customer_index + rng.choice([0, 1, 2] * 30 + [3])
        row["apms_cstmr_id"] = rng.choice(
            [None, customer_index] * 40 + [customer_index + 1]
        )
        days_to_maturity = rng.choice([None, None, -1, 0, 90, 91, 365, 366, 1825, 1826])
        row["ac_maturity_dt"] = (
            None
            if days_to_maturity is None
            else row["rpt_prd_end_dt"] + timedelta(days=days_to_maturity)
        )
    # The table's first and last periods each contain only a row with a null customer and category.
    for day in (date(2022, 8, 31), date(2025, 4, 30)):
        accounts.append(
            {**accounts[1], "rpt_prd_end_dt": day, "uen": None, "lvl1_prod_dsc": None}
        )
    account_ids = [row["acct_id"] for row in accounts]

    lines = ["|".join(map(rng.choice, FEED_FIELDS)) for _ in range(200)] + [
        "",
        "|" * 7,
        "1|2025-03-31|001",
    ] * 4
    rows_by_table = {
        "account_universe": add_duplicates(accounts),
        "borrower_balances": add_duplicates(
            generate_rows(
                700,
                uen=CUSTOMERS + ["extract only"],
                rpt_prd_end_date=DATE_TEXTS,
                prod_nm=PRODUCTS,
                level_1_product_description=[
                    "deposit",
                    "deposit",
                    "loan",
                    "loan",
                    "deposits",
                    "Loan",
                    "card",
                    None,
                ],
                balance=AMOUNTS,
                cad_to_us_exchange_rate=RATES,
            )
        ),
        "op_acct_txn": generate_wide_rows(
            700, 18, sum_credit_trans_ext1=AMOUNTS, exg_rate_val=RATES
        ),
        "op_acct_txn_archive": generate_wide_rows(60, 12),
        "term_loans": add_duplicates(
            generate_rows(
                400, uen=CUSTOMERS, rpt_prd_end_dt=DATE_TEXTS, balance_new_1=AMOUNTS
            )
        ),
        "postings": add_duplicates(
            add_ids(
                generate_rows(
                    300,
                    uen=CUSTOMERS,
                    acct_id=[1] * 15 + list(range(2, 32)),
                    posted_ts=INSTANTS,
                    value_dt=DATE_TEXTS,
                    txn_tp=["CREDIT"] * 5 + ["DEBIT", "credit", "CREDIT ", None],
                    amount=AMOUNTS,
                    memo=[None, "note " * 500],
                ),
                "posting_id",
            )
        ),
        "account_corrections": add_duplicates(
            add_ids(
                generate_rows(
                    250,
                    issued_ts=INSTANTS[:3],
                    change_cd=["U", "U", "U", "D", "D", "u", "X", None],
                    acct_id=account_ids + [9999] * 50,
                    rpt_prd_end_dt=PERIODS[-18:] + [date(2023, 5, 31)],
                    uen=CUSTOMERS + ["new customer"],
                    lvl1_prod_dsc=CATEGORIES,
                    ccy=CURRENCIES,
                    balance=AMOUNTS,
                ),
                "correction_id",
            )
        ),
        "account_feed": add_ids(
            generate_rows(
                300, file_nm=["a.txt", "b.txt"], received_ts=INSTANTS, raw_line=lines
            ),
            "line_id",
        ),
        "legal_entities": [
            {"uen": uen, **row}
            for uen, row in zip(
                REGISTERED,
                generate_rows(
                    len(REGISTERED),
                    parent_uen=PARENTS,
                    industry=["farming", "retail", None],
                ),
            )
        ],
        "credit_defaults": add_duplicates(
            generate_rows(
                12, uen=REGISTERED[1:], default_dt=[*PERIODS, date(2024, 1, 1)]
            )
        ),
        "product_map": add_ids(
            generate_rows(
                90, **LEVELS, prod_family=["Cash", None], report_line=["1", "2"]
            ),
            "map_id",
        ),
        "fx_rates": add_duplicates(
            generate_rows(
                70,
                rate_dt=[
                    date(2023, 2, 15),
                    date(2023, 12, 30),
                    date(2023, 12, 31),
                    date(2024, 1, 1),
                    date(2024, 9, 2),
                ],
                ccy=["CAD", "CAD", "CAD", "EUR", " cad", "USD", "JPY"],
                usd_rate=[None, 0.0, 0.7, 0.75, 0.813614, 1.1],
                published_ts=INSTANTS[4:-4],
            )
        ),
    }
    # Timestamps at and just before the monthly store's cutoffs, so that each of its runs has new data.
    load_times = [
        datetime(2025, month, 10, tzinfo=timezone.utc) + timedelta(microseconds=offset)
        for month in (1, 2)
        for offset in (-1, 0)
    ]
    load_rows = accounts + [
        {**row, **generate_rows(1, uen=CUSTOMERS, balance=AMOUNTS)[0]}
        for row in accounts[::3]
    ]
    rows_by_table["account_loads"] = add_ids(
        [{**row, "loaded_ts": rng.choice(load_times)} for row in load_rows], "row_id"
    )
    for row in rows_by_table["account_corrections"]:
        row["issued_ts"] = load_times[row["correction_id"] // 2 % len(load_times)]
    return {
        name: _to_arrow_table(table_rows) for name, table_rows in rows_by_table.items()
    }


def write_tables(tables: dict[str, pa.Table], data_dir: Path, files: int = 1) -> str:
    """Write each table as a directory of ``files`` part files, and return the data directory."""
    for name, table in tables.items():
        for part_index in range(files):
            write_part_file(table, data_dir, name, part_index, files)
    return str(data_dir)


def write_part_file(
    table: pa.Table, data_dir: Path, name: str, part_index: int, files: int
) -> None:
    """Write one part file of a table whose rows are split round-robin into ``files`` parts."""
    path = data_dir / f"{name}.parquet" / f"part-{part_index}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.take(pa.array(range(part_index, table.num_rows, files), pa.int64())), path
    )


def _to_arrow_table(rows: list[dict]) -> pa.Table:
    def infer_arrow_type(name: str) -> pa.DataType:
        return next(
            _ARROW_TYPES[type(row[name])] for row in rows if row[name] is not None
        )

    return pa.Table.from_pylist(
        rows, pa.schema([(name, infer_arrow_type(name)) for name in rows[0]])
    )
