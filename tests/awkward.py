"""Generate a small dataset with a high rate of edge cases and malformed records.

All people are fictional, and the text and bytes are deliberately corrupted for the tests. Values are sampled from
short lists, so that duplicate keys, ties and exact threshold values are common.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from kinfold.sources import layouts
from tests.support import encode_ebcdic, format_fixed_width

_FIRST_NAMES = ["Łucja", "Jan", "Strauß", "NA", "Żaneta Maria Małgorzata", "O𝒩a"]
_LAST_NAMES = ["Wąs", "Jan", "Nowak-Śliwa", 'Ko"t', "Brzęczyszczykiewicz-Grzegorzewska"]
_STREETS = [
    "Łódź ul. Śląska 1",
    "Łódź, ulica Śląska 12a m. 03",
    "Wólka 7/2",
    "os. 3 Maja 4 M. 5/6",
    "Opl. al. pl.Nowy 5",
    "Łódź ulica 5",
    'Dom "Pod|Lipą" \\ tył',
    "Łódź\r\nul. Długa\n2",
]
_REGIONS = [
    ("Łódź", "łódzkie", "00950"),
    ("Łódź", "łódzkie", "90001"),
    ("Płock", "mazowieckie", "00950"),
]
_INCOMES = [
    None,
    -1,
    0,
    50_000,
    50_001,
    85_000,
    85_001,
    90_000,
    120_000,
    120_000,
    130_000,
    200_000,
    99_999_999,
]
_PRICES = [
    None,
    "0",
    "-5.50",
    "0.01",
    "10.05",
    "999.99",
    "50000",
    "100000",
    "150000",
    "300000",
]
_FILE_NAMES = ["z.dat", "_y 1%.gz", "../x", "7"]
_NUMBER_CELLS = [
    "",
    " ",
    "+5",
    "-5",
    "007",
    "1.5",
    "1.234",
    "1 2",
    "1e3",
    "Ż",
    "\x005",
    "2147483648",
    "9" * 19,
]


def generate_edge_case_tables(seed):
    """Generate the rows of every stored table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    tables = {
        "a_customers": generator.repeated(generator.a_customer, 90),
        "b_customers": generator.repeated(generator.b_customer, 70),
        "cust_info": generator.repeated(generator.estimate, 450),
        "a_transactions": generator.repeated(generator.a_row, 600),
        "b_transactions": generator.repeated(generator.b_row, 250),
        "match_reviews": [generator.review(review_id) for review_id in range(80)],
        "campaigns": [
            (1, "usual", 50_000, 300_000, 85_000, 200),
            (2, None, 120_000, 0, 85_000, 3),
            (3, "nobody removed", -5, -(10**7), 0, -1),
            (4, "nobody selected", 10**18, 9 * 10**18, 0, 0),
            (5, "usual again", 50_000, 300_000, 85_000, 200),
        ],
    }
    # Boundary values for the column types: the maximum price and the minimum and maximum IDs.
    tables["b_transactions"].append(
        (
            2**63 - 1,
            "P1",
            Decimal("9" * 16 + ".99"),
            99,
            None,
            -(2**63),
            generator.day(),
        )
    )
    row_factories = [
        generator.a_customer,
        generator.b_customer,
        generator.estimate,
        generator.a_row,
        generator.b_row,
    ]
    for layout, row_factory in zip(layouts.FEEDS, row_factories):
        tables[layout.feed] = generator.feed(layout, row_factory, 160)
    return tables


class _RandomDataGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.people = [
            (
                self.choice(_FIRST_NAMES),
                self.choice(_LAST_NAMES),
                self.choice(_STREETS),
                *self.choice(_REGIONS),
            )
            for _ in range(45)
        ]

    def repeated(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return self.sample(
            rows + self.choices(rows, k=count // 10), count + count // 10
        )

    def sometimes(self, probability, value, default):
        return value if self.random() < probability else default

    def day(self):
        return date(2022, 12, 10) + timedelta(
            self.sometimes(0.1, self.randrange(420), self.randrange(45))
        )

    def identity(self, missing_value):
        values = list(self.sometimes(0.1, self.people[0], self.choice(self.people)))
        if self.random() < 0.05:
            values[:2] = values[1], values[0]
        while self.random() < 0.4:
            index = self.randrange(6)
            text = values[index] or ""
            offset = self.randrange(len(text) + 1)
            values[index] = self.choice(
                [
                    missing_value,
                    " \t",
                    text.lower(),
                    f"\xa0{text}\x85",
                    text.replace(" ", " \x1f"),
                    text.lstrip("0") or text,
                    text.translate(str.maketrans("ŁłŚąęóźŻ", "LlSaeozZ")),
                    text[:offset] + text[offset + 1 :],
                    text[:offset] + "x" + text[offset:],
                    text[:20],
                ]
            )
        return values

    def a_customer(self):
        return (
            self.randrange(1, 80),
            *self.identity(""),
            self.choice(["1", "2", "", "y"]),
        )

    def b_customer(self):
        return self.randrange(1, 80), *self.identity(None)

    def estimate(self):
        date_str = self.sometimes(
            0.1,
            self.choice(["", "2023-02-29", "2023-1-5", "2023-01-05 "]),
            self.day().isoformat(),
        )
        tenure = self.choice(["O", "R", "o", "U", ""])
        return (
            self.randrange(1, 700),
            *self.identity(""),
            self.choice(_INCOMES),
            tenure,
            date_str,
        )

    def sale(self):
        day, price = self.day(), self.choice(_PRICES)
        custid = self.sometimes(
            0.33, 1, self.sometimes(0.05, None, self.randrange(1, 90))
        )
        quantity = self.choice([None, -1, 0, 1, 1, 1, 2, 3])
        received_on = day + timedelta(self.choice([-400, -1, 0, 0, 0, 1, 7, 8, 30, 31]))
        return day, custid, quantity, price and Decimal(price), received_on

    def a_row(self):
        day, custid, quantity, price, received_on = self.sale()
        trans_type = self.choice(
            ["PUR", "PUR", "PUR", "pur", "RET", "Ret", "ADJ", "PUR ", ""]
        )
        date_str = self.sometimes(
            0.06,
            self.choice(["", "230229", "000229", "2301011", "991231"]),
            f"{day:%y%m%d}",
        )
        product = self.choice(["P1", "p1", "P2", "ß3", ""])
        discount = self.choice(["", "0", "5", "050", "100", "101", "+5", " 5", "x"])
        returnid = self.sometimes(
            0.15 if trans_type.upper() == "PUR" else 0.9, self.randrange(260), None
        )
        reason = self.choice(["", "too big", "TOO BIG", "broken"])
        return (
            self.randrange(240),
            trans_type,
            date_str,
            custid,
            product,
            quantity,
            price,
            discount,
            returnid,
            reason,
            received_on,
        )

    def b_row(self):
        day, custid, quantity, price, received_on = self.sale()
        date_str = self.sometimes(
            0.06,
            self.choice([None, "brak", "0000-00-00", "2023-01-05\n"]),
            day.isoformat(),
        )
        product = self.choice(["P1", "p2", "SS3", "a,b", None])
        return (
            self.randrange(200),
            product,
            price,
            quantity,
            date_str,
            custid,
            received_on,
        )

    def review(self, review_id):
        ids = [self.randrange(1, 90) for _ in range(3)]
        for index in self.sample(range(3), self.choice([1, 1, 1, 2, 3])):
            ids[index] = None
        return review_id, *ids, self.choice([True, False, None]), self.day()

    def feed(self, layout, row_factory, count):
        files = [
            (name, date(2024, 1, 1 + index // 2))
            for index, name in enumerate(_FILE_NAMES)
        ]
        records = self.repeated(
            lambda: self.record(layout, list(row_factory()[: len(layout.fields)])),
            count,
        )
        return self.sample(
            [
                (line_id, *self.choice(files), raw)
                for line_id, raw in enumerate(records)
            ],
            len(records),
        )

    def record(self, layout, values):
        for index, field in enumerate(layout.fields):
            if not field.is_text and self.random() < 0.07:
                values[index] = self.choice(_NUMBER_CELLS)
        if layout.separator:
            cells = ["" if value is None else str(value) for value in values]
            cells = [
                self.sometimes(0.3, '"' + cell.replace('"', '""') + '"', cell)
                for cell in cells
            ]
            text = layout.separator.join(cells)
        else:
            text = format_fixed_width(layout, *values)
        codec = self.sometimes(
            0.15, self.choice(["utf-8", "cp1250", "iso-8859-2"]), layout.charset.codec
        )
        raw = (
            encode_ebcdic(text)
            if layout.record_length
            else text.encode(codec, "replace")
        )
        offset = self.randrange(len(raw))
        corrupt_byte = bytes(
            [self.choice([0, 0x15, 0x22, 0x25, 0x81, 0x85, 0xA0, 0xDF])]
        )
        corrupt_records = [
            b"",
            raw[:offset],
            raw + b"|,x",
            b"\xef\xbb\xbf" + raw,
            *[raw[:offset] + corrupt_byte + raw[offset + 1 :]] * 4,
        ]
        raw = self.sometimes(0.25, self.choice(corrupt_records), raw)
        return (
            raw
            if layout.record_length
            else raw.replace(b"\n", b"\t").replace(b"\r", b" ")
        )
