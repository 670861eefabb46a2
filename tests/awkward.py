"""A small dataset in which nearly every row is an edge case, with many ties and duplicates.

All data is synthetic, including the deliberately malformed JSON and CSV.
"""

import json
import random
from datetime import date, timedelta

from ordermill.schemas import ORDER_COLUMNS
from tests.support import build_csv_body, get_run_timestamp

CUSTOMER_IDS = [None, "", " ", "k1", " K1 ", "K1\t", "007", "Ж1", "😀", "￮"]
NAMES = [None, "", " Ola ", "Ola", 'Per "P", Jr', "Zoë\nZed", " Ola", "a\\"]
PHONES = [
    None,
    "",
    '""',
    "N/A",
    "None",
    " +1-123456",
    "+1-123456\n",
    "+１-123456",
    "+1234-123456",
]
EMAILS = [
    None,
    "",
    " ",
    "N/A",
    " Invalid-Email",
    "a@b.c",
    "É@x.test",
    "a@x.test\n",
    "\ta@x.test",
]
ORDER_IDS = [None, "", "  ", " S1", "s1", "S1\t", "S1-1", "1:S"]
DATES = [
    None,
    "",
    "2025-02-29",
    "2025-1-6",
    "2025-01",
    "2025-01-06 tbc",
    "0000-01-01",
    " 2024-12-31 ",
    "2025-01-06\n",
    "06.01.2025",
    "2026-06-20",
]
TOTALS = [None, "", "0", "-0.004", "-0.005", "1e1", " +.5 ", "5."]
TOTALS += ["1,5", "$5", "９", "9999999999.995"]
QUANTITIES = [None, 0, -1, 2.5, -2.5, 0.4, "3", " 2 ", "1e1"]
QUANTITIES += ["", "few", True, [1], {"n": 1}, 10**19]
PRICES = [None, 0, -5, 1.005, "2.50", "\t2", "ask", False, 10**10, 9999999999.99]
PRODUCT_IDS = [None, "", " A1 ", "a1", 7019, True, ["A1"], "😀", "￮"]
ITEM_ELEMENTS = [None, 3, "A1", [], {}, {"Quantity": 2, "quantity ": 1, "": 0}]
ITEMS_JSON = [
    None,
    "",
    "  ",
    "\t",
    "[]",
    "\n[ ]\n",
    "null",
    "7",
    '"[]"',
    '{"lines": [1]}',
    "N/A",
    "[{'quantity': 1}]",
    '[{"quantity": 1},]',
    '[{"quantity": 1',
    '[{"quantity": 1, "quantity": 1}]',
    '[{"a": {"b": 1, "b": 2}}]',
    '[{"quantity": NaN}]',
    '[{"quantity": 1}] x',
    "[1][2]",
    "[1]]",
    "[1], [2]",
    '{"a": 1}}',
    '[{"product_id": "A1", "product_name": "Bowl [blue]", "quantity": 1, "price": 1e1}] ',
]
MALFORMED_CSV_RECORDS = [
    "a,b",
    "1,2,3,4,5,6,7,[],9",
    'a,"b"x,"c\nd",4,5,6,7,[]',
    '""',
    " ",
]


class EdgeCaseGenerator:
    """Generates random rows that mix typical values with the edge cases above."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, default, edge_cases, probability=0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def line(self):
        choice = self.random.choice
        fields = {
            "product_id": self.pick(choice(["A1", "B1", "C1", "D1"]), PRODUCT_IDS),
            "product_name": self.pick(choice(["Kettle", "Sieve"]), NAMES),
            "quantity": self.pick(choice([1, 2]), QUANTITIES),
            "price": self.pick(choice([5, 10]), PRICES),
        }
        fields.pop(self.pick(None, list(fields), 0.05), None)
        return self.pick(fields, ITEM_ELEMENTS, 0.05)

    def order(self, num_order_ids, edge_case_items=ITEMS_JSON):
        randrange = self.random.randrange
        order_date = date(2024, 11, 28) + timedelta(days=3 * randrange(70))
        items_json = json.dumps([self.line() for _ in range(randrange(1, 4))])
        return {
            "customer_id": self.pick(f"K{min(randrange(90), 60)}", CUSTOMER_IDS),
            "customer_name": self.pick(f"Name {randrange(3)}", NAMES),
            "customer_phone": self.pick(
                f'"+47-{100000 + randrange(900)}"', PHONES, 0.6
            ),
            "customer_email": self.pick(f" U{randrange(900)}@Shop.Test", EMAILS, 0.6),
            "order_id": self.pick(f"S{randrange(num_order_ids)}", ORDER_IDS, 0.08),
            "order_date": self.pick(order_date.isoformat(), DATES),
            "order_total": self.pick(self.random.choice(["10", "20.00"]), TOTALS),
            "order_items": self.pick(items_json, edge_case_items, 0.2),
        }

    def feed(self, extract):
        versions = [self.order(50) for _ in range(70)] + extract[:25]
        run_offsets = [-1, 1, 2, 3, 7, 8, 9, 14]
        rows = [
            self.random.choice(versions)
            | {"_loaded_at": get_run_timestamp(self.random.choice(run_offsets))}
            for _ in range(300)
        ]
        return [
            *rows,
            versions[0] | {"order_id": " ", "_loaded_at": get_run_timestamp(5)},
        ]

    def downloads(self):
        orders = [self.order(60, ["", " ", "null", "[]"]) for _ in range(40)]

        def sample_csv(**options):
            return build_csv_body(self.random.sample(orders, 15), **options)

        reordered_columns = [
            "note",
            *reversed(ORDER_COLUMNS),
            "order_id",
            "Note, 2",
            "note",
        ]
        runs = [
            [(200, sample_csv()), (None, None)],
            [
                (200, sample_csv()),
                (200, sample_csv(ending="\r\n")),
                (204, build_csv_body([]) + "\n\r\n"),
            ],
            [
                (200, sample_csv() + MALFORMED_CSV_RECORDS[0]),
                (200, sample_csv(columns=ORDER_COLUMNS[2:])),
            ],
            [
                (200, sample_csv() + MALFORMED_CSV_RECORDS[2]),
                (200, '"order_id"x,b\n1,2'),
            ],
            [(200, sample_csv() + '1,2,3,4,5,6,7,"[')],
            [
                (200, "\n" + sample_csv(columns=reordered_columns)),
                (302, sample_csv() + '\n1,a"b,3,4,5,6,7,'),
            ],
            [(200, sample_csv()), (200, ""), (200, None), (200, sample_csv().upper())],
            [(200, build_csv_body([]).rstrip())],
            [
                (200, sample_csv().replace("order_id", '"order_id"')),
                (200, sample_csv().rstrip("\n")),
            ],
            [(200, sample_csv() + "1,2,3,4,5,6,7,[] x")],
            [(404, sample_csv()), (200, "<html>\n<p>a, b</p>")],
        ]
        files = [
            (run, *response)
            for run, responses in enumerate(runs)
            for response in responses
        ]
        return [
            (
                file_id,
                get_run_timestamp(run),
                f"https://shop.test/{file_id}.csv",
                status,
                body,
            )
            for file_id, (run, status, body) in enumerate(files)
        ]

    def arrivals(self):
        orders = [self.order(60) for _ in range(60)]
        paths = [f"in/orders_{n}.csv" for n in range(14)] + [
            "orders_x/a.csv",
            "in/ORDERS_1.csv",
        ]
        paths += ["in/orders_1.csv.tmp", "in/orders_1.csv\n", "in/orders_1xcsv"]
        bodies = [
            "",
            "\n\n",
            build_csv_body([]),
            '"cut\na,b\n',
            "<html>\n<p>down</p>\n",
        ]
        for extra_record in [
            *MALFORMED_CSV_RECORDS,
            "",
            "",
            'a,"cut\n1,2,3,4,5,6,7,[]',
        ] * 3:
            line_ending = self.random.choice(["\n", "\r\n"])
            valid_csv = build_csv_body(
                self.random.sample(orders, 4), ending=line_ending
            )
            bodies.append(
                f"{valid_csv}{extra_record}{line_ending}1,2,3,4,5,6,7,{line_ending}"
            )
        files = [
            (f"odd/orders_{index}.csv", body) for index, body in enumerate(bodies[:5])
        ]
        files += [(self.random.choice(paths), body) for body in bodies]
        return [
            (file_id, path, get_run_timestamp(self.random.choice([13, 14, 15])), body)
            for file_id, (path, body) in enumerate(files)
        ]

    def requests(self):
        metrics = [
            "revenue",
            " UNITS ",
            "order lines",
            "orders",
            "customers",
            "buyers",
            None,
        ]
        dimensions = [None, " ", "sku", "Product Name", "week", "date"]
        dimensions += ["client name", "reachable", "x"]
        pairs = [(metric, dimension) for metric in metrics for dimension in dimensions]
        limits = [None, None, 1, 3, 2**31 - 1, 0, -1]
        return [
            (n, *pair, self.random.choice(limits), None) for n, pair in enumerate(pairs)
        ]


def generate_edge_case_tables(seed):
    generator = EdgeCaseGenerator(seed)
    extract = [generator.order(900) for _ in range(300)]
    extract += [
        generator.order(900) | {"order_items": items} for items in ITEMS_JSON
    ] + extract[:8]
    return {
        "order_extract": extract,
        "order_feed": generator.feed(extract),
        "extract_downloads": generator.downloads(),
        "landing_files": generator.arrivals(),
        "metric_requests": generator.requests(),
    }
