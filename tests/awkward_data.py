"""Generate a small random book and feeds with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed identifiers and sheet lines. Values are
sampled from short lists, so ties, duplicates, nulls and boundary values are frequent. Keys are
skewed: one CUSIP, one sponsor and one instrument each have about a third of their table's rows.
"""

from datetime import date, datetime, timedelta
from random import Random

HOT_CUSIP = "Z4YFUMT93"
CUSIPS = [f"ZB{n:06d}{n % 10}" for n in range(45)]
EDGE_CASE_CUSIPS = [
    None,
    "",
    "  ",
    "TBD",
    "tbd ",
    "z4yfumt93",
    f"{HOT_CUSIP} ",
    f" {HOT_CUSIP}",
]
EDGE_CASE_CUSIPS += ["ZB00000é1", "12345*@#7", "ZB000001\n", "zb0000022"]

NAME_STEMS = ["Oak", "Oaks", "Elm", "Harbor", "Harbour", "Côte"]
NAME_STEMS += ["North-Atlantic", "Intercontinentalwind"]
EDGE_CASE_NAMES = [
    None,
    "",
    " - ",
    "A",
    "Greatest Re",
    "TEST Re",
    "Demo Re",
    'The "Big", Re\\',
    "保険",
]
EDGE_CASE_STATUSES = ["BOUND ", "on hold", " Bound", "Matured", None]
NOTES = [None, "", " padded ", 'a,"b"\\', "one\ntwo\r\nthree\r", "#", '""']

SHEET_DATES = [date(2024, 6, 28) - timedelta(weeks=n) for n in range(22) if n != 5]
SHEET_DATES += [
    date(2024, 3, 20),
    date(2024, 3, 21),
    date(2024, 3, 31),
    date(2024, 6, 20),
]
SHEET_DATES += [date(2023, 6, 23), date(2023, 9, 1), date(2023, 12, 22)]
EDGE_CASE_DATES = [
    date(1970, 1, 1),
    date(2024, 5, 29),
    date(2024, 5, 30),
    date(2024, 6, 30),
]
EDGE_CASE_DATES += [
    date(2024, 2, 29),
    date(2025, 6, 27),
    date(2023, 9, 15),
    date(2023, 9, 16),
]
EDGE_CASE_DATES += [date(1900, 1, 1), date(9999, 12, 31)]

PRICES = ["100"] * 8 + [
    "103",
    "103.000001",
    "97",
    "96.99",
    "99.5",
    "50",
    "1000",
    "0",
    "-100",
    None,
]
PRICES += ["0.000001", "999999999999.999999"]
AMOUNTS = ["1000000"] * 6 + ["1000000.0001", "500000", "1", "0", "-5", None]
RATES = ["5"] * 5 + ["5.000001", "5.25", "2", "8", "500", "0", None]

LINE_FIELDS = [
    [*CUSIPS[:6], " zb0000011 ", '"ZB0000033"', HOT_CUSIP, "", "n/a", "N/A"],
    ["2024-06-28", "06/28/2024", " 2024-07-05", '"2024-05-03"'] * 4
    + [
        "2024-02-30",
        "13/01/2024",
        "2024-6-28",
        "2024-06-28 10:00",
        "2024-06-28\n",
        "n/a",
    ],
    ["Oak Re", '"Oak, Ltd."', '"The ""Big"" Re"', '" n/a "', '""', "", '""""', "Côte\\"]
    * 3
    + ['Oak "Re"', ' "Oak"', '"Oak', "Oak,Re"],
    ["1000000", '"1,000,000.50"', "-5", "", "999999999999.9999"] * 4
    + ["1e6", "1234567890123"],
    ["100", " 99.5 ", "103%", "n/a", "0"] * 4
    + ["#VALUE!", "99.12345", ".5", "5.", "+5"],
    ["5", "5.25%", ""] * 6 + ["5%%", "%", "５", "5\r"],
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    "Total: 3 bonds",
    ",,,,,",
    '"' + 'ab""' * 5000 + '",,,,,',
]


class _RandomDataGenerator(Random):
    def mostly(
        self, default: object, *alternatives: object, rate: float = 0.1
    ) -> object:
        return self.choice(alternatives) if self.random() < rate else default

    def cusip(self) -> str | None:
        return self.mostly(
            self.mostly(self.choice(CUSIPS), *EDGE_CASE_CUSIPS), HOT_CUSIP, rate=1 / 3
        )

    def name(self) -> str | None:
        name = f"{self.choice(NAME_STEMS)} Re {self.randint(2019, 2024)}-{self.randint(1, 99)}"
        return self.mostly(name, name.upper(), *EDGE_CASE_NAMES)

    def arrival(self, day: date | None) -> datetime:
        day_start = datetime.fromordinal(
            min(day or date.max, date(2024, 6, 28)).toordinal()
        )
        return day_start + timedelta(hours=self.choice([0, 9, 9, 9, 17, 33, 34, 500]))

    def instrument(self, instrument_id: int) -> dict:
        return {
            "instrument_id": instrument_id,
            "sponsor_id": self.mostly(
                self.choice([None, *range(1, 34)]), 1, rate=1 / 3
            ),
            "instrument_name": self.name(),
            "status": self.mostly("Bound", *EDGE_CASE_STATUSES, rate=0.3),
            "security_type": self.mostly("CAT Bond", "cat bond ", "Reinsurance", None),
            "cusip": self.mostly(self.cusip(), None, "ZUNQUOTED", rate=0.4),
            "instrument_deleted": self.mostly(False, True, None),
            "peril": self.mostly("Wind", "wind ", "Quake", "Cyber", "", None, rate=0.5),
            "trigger_type": self.choice(
                ["Indemnity", "INDEMNITY ", "Parametric", None]
            ),
            "notes": self.choice(NOTES),
        }

    def layer_ids(self, num_instruments: int) -> dict:
        instrument_id = self.mostly(self.randint(1, num_instruments + 3), 7, rate=0.1)
        return {
            "instrument_id": self.mostly(instrument_id, None, rate=0.02),
            "analysis_id": self.mostly(1, 2, None, rate=0.08),
        }

    def quotes(
        self, count: int, dates: list[date], **column_values: list
    ) -> list[dict]:
        rows = []
        for _ in range(count):
            day = self.mostly(self.choice(dates), None, rate=0.02)
            cusip = self.cusip()
            rows.append(
                {
                    "cusip": cusip,
                    "indication_date": day,
                    "bond_name": self.mostly(
                        _RandomDataGenerator(str(cusip)).name(), self.name(), rate=0.05
                    ),
                    "received_at": self.arrival(day),
                    **{
                        column: self.choice(values)
                        for column, values in column_values.items()
                    },
                }
            )
        return self.with_copies(rows)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(
    seed: int = 0, num_instruments: int = 400
) -> dict[str, list[dict]]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    sponsors = [
        {
            "sponsor_id": n,
            "sponsor_name": rng.mostly(
                "Oak Mutual", *EDGE_CASE_NAMES, rate=0.2 * (n > 1)
            ),
            "sponsor_deleted": rng.mostly(False, True, None, rate=0.1 * (n > 1)),
            "parent_sponsor_id": rng.mostly(n - 1, None, n, n + 1, 999, rate=0.25),
        }
        for n in range(1, 31)
    ]
    terms = [
        {
            **rng.layer_ids(num_instruments),
            "inuring_seq": rng.mostly("1", "1 ", "01", "2", "", None),
            "inception_date": rng.choice(
                ["2021-03-01", "2024-01-01", "2024-07-31", None]
            ),
            "expiration_date": rng.choice(
                [
                    "2024-06-27",
                    "2024-06-28",
                    "2024-06-30",
                    "2026-02-28",
                    "9999-12-31",
                    None,
                ]
            ),
            "principal_amount": rng.choice(AMOUNTS),
            "annual_spread_pct": rng.choice(RATES),
        }
        for _ in range(num_instruments * 3 // 2)
    ]
    analyses = [
        {
            **rng.mostly(
                {"instrument_id": n, "analysis_id": 1}, rng.layer_ids(num_instruments)
            ),
            "is_default": rng.mostly(True, False, None, rate=0.05),
            "analysis_type": rng.mostly(12, 11, None, rate=0.05),
            "vendor": rng.mostly("AIR", "air", "AIR ", " AIR", None),
            "expected_loss_pct": rng.choice(RATES),
        }
        for n in [*range(1, num_instruments + 1), *[7] * 5]
    ]
    edits = [
        {
            "edit_id": n * n,
            "edited_at": rng.arrival(rng.choice(SHEET_DATES)),
            **rng.instrument(
                rng.mostly(rng.randint(300, num_instruments + 20), 7, rate=1 / 3)
            ),
        }
        for n in range(300)
    ]
    sheet_lines = [
        {
            "file_name": f"sheet_{file_index}.csv",
            "line_no": line_no,
            "line_text": rng.mostly(
                ",".join(map(rng.choice, LINE_FIELDS)), *EDGE_CASE_LINES
            ),
            "received_at": f"2024-06-28 {hour}:00",
        }
        for file_index, hour in enumerate(["09", "09", "17"])
        for line_no in range(1, 150)
    ]
    all_dates = SHEET_DATES + EDGE_CASE_DATES
    return {
        "sponsors": sponsors,
        "instruments": [rng.instrument(n) for n in range(1, num_instruments + 1)],
        "terms": rng.with_copies(terms),
        "analyses": rng.with_copies(analyses),
        "instrument_edits": rng.with_copies(edits),
        "sheet_lines": rng.with_copies(sheet_lines),
        "quotes_swissre": rng.quotes(
            2500,
            SHEET_DATES,
            notional_outstanding=AMOUNTS,
            mid_price=PRICES,
            coupon=RATES,
        ),
        "quotes_bloomberg": rng.quotes(1200, all_dates, floating_spread=RATES),
        "quotes_ak": rng.quotes(400, all_dates, mid_price=PRICES),
        "quotes_rbc": rng.quotes(500, all_dates, bid_price=PRICES, ask_price=PRICES),
    }
