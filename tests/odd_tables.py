"""Generate small input tables with many edge cases. All names, addresses and text are synthetic.

Values are sampled from short lists, so ties, name collisions, duplicates and nulls are common, and most
timestamps fall on or near a reporting period boundary. Malformed JSON and CSV records are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from tallyward.plans.defaults import NOW
from tallyward.sources.tables import SCHEMAS
from tests.support import arrow_table

DAYS = [date.fromisoformat(day) for day in """
        2024-12-31 2025-06-17 2025-06-18 2025-10-05 2025-12-31 2026-01-01 2026-02-01 2026-03-01 2026-03-31
        2026-04-01 2026-05-01 2026-05-18 2026-05-19 2026-05-22 2026-05-31 2026-06-01 2026-06-05 2026-06-11
        2026-06-15 2026-06-18 2026-06-19 2026-07-01""".split()]
LOOKBACK_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 5, 10, 60, 120, 180, 24 * 60, 7 * 24 * 60)
]
TIMESTAMP_JITTER = [
    timedelta(microseconds=offset) for offset in (0, 0, -1, 1, 90_000_000)
]

USERS = [
    "ANA",
    "ANA",
    "ana",
    "BO_",
    "SVC_LOADER",
    "SVC_LOADER",
    "SVCX",
    "ÉMILE",
    "GONE",
    None,
]
TEAM_ROLES = [f"R{number}" for number in range(14)]
ROLES = [
    "PUBLIC",
    "AI_FULL_USER",
    "AI_FUNCTIONS_USER",
    "ACCOUNTADMIN",
    "ANA",
    *TEAM_ROLES,
]
VIEWER_ROLES = [
    "GLOBAL_ANALYST",
    "AMER_ANALYST",
    "EMEA_ANALYST",
    "APAC_ANALYST",
    "amer_analyst",
    None,
]
REGIONS = ["AMER", "AMER", "EMEA", "APAC", "emea", None]
CHANNELS = [
    "Paid Search",
    "Display",
    "Connected TV",
    "Streaming Audio",
    "Social Media",
    "display",
]
CLIENTS = "Nordwind Café|nordwind  café |Nordwand Cafe|Acme, Ltd|Acme Labs|ab|abab|baba|𝔘ber Go".split(
    "|"
)
ACCOUNTS = ["org-a", "org-a", "org-b", "ORG-A", "org-c", "", None]
WORDS = "the the budget Budget pacing concern goal kpi bidding meeting slogan Größe 広告 don't a_b q3 📣 —".split()
TABLES = [
    "DB.MART.INVOICES",
    "db.mart.invoices",
    "DB.RAW.PAYMENTS",
    "DB.RAW.T",
    "OTHER.X.Y",
    "BARE",
    None,
]
COLUMNS = ["EMAIL", "email", "A", "B", "C", "D", None]
ADDRESSES = [
    *"10.0.0.1 10.0.0.1 10.255.255.255 11.0.0.0 10.1.2.3 010.001.002.200 192.0.2.7 256.1.1.1 1.2.3 2001:db8::1".split(),
    " 10.0.0.1",
    "10.0.0.1\n",
    None,
]
CIDR_RANGES = [
    *"10.0.0.0/8 10.1.2.77/24 10.1.2.0/24 192.0.2.7/32 192.0.2.7 11.0.0.0/33 10.1.2.3/ office".split(),
    None,
]
SERVICES = ["WAREHOUSE_METERING"] * 6 + [
    "WAREHOUSE_METERING_READER",
    "AI_SERVICES",
    "CODE_ASSISTANT_CLI",
]
AGENTS = ["D.S.A", "D.S.B", "D.T.A", "E.S.A", "D.S", "D.S.A.X"]
STATEMENTS = [
    "SELECT a1, 12 FROM t WHERE x = 'it''s' AND y = 1.5",
    "select  A1,\n7 from T where x = '' and y = 22.0 ",
    "select 'open ''quote from t_9 where 9x",
    "select * from Information_Schema.tables",
    "select * from information_schema.tables",
    "select * from informationXschema",
    "select '" + "📣é" * 150 + "'",
    None,
]
JOINS = [
    "select 1 from db.s.a x join db.s.b AS y on x.k=y.k and y.d\n=\tx.d where x.n = 'y.n = x.n' and y.k = x.k",
    "SELECT * FROM DB.S.B p JOIN DB.S.A q ON p.k = q.k JOIN db.s.a r ON r.up = q.k = p.z, (from db.s.c p) join t u",
    "select 1 from db.s.a join db.s.c c on a.k = c.k and c.k = c.j join db.s.d d on 'it''s' = d.t or d.k = c.k",
]
ISO_TIMES = [
    *(
        f"2026-06-18T{time}"
        for time in (
            "16:00:00",
            "15:59:59.999999",
            "17:00:00.5",
            "17:00:00.5",
            "18:00:00",
        )
    ),
    *"2026-06-17T23:59:59 2026-06-25T23:00:00 2026-06-26T00:00:00 2026-02-30T00:00:00".split(),
    "2026-06-18T17:00:00Z",
    "2026-06-18",
    "pending",
    None,
]


class EdgeCaseTables:
    """Seeded test data generator with one method per input table that returns the table's rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> Path:
        for name in SCHEMAS:
            rows = getattr(self, name)()
            self.random.shuffle(rows)
            pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
        return output_dir

    def one(self, values):
        return self.random.choice(list(values))

    def some(self, values, max_size: int = 3) -> list | None:
        return self.one(
            [
                None,
                *(
                    self.random.choices(values, k=count)
                    for count in range(max_size + 1)
                ),
            ]
        )

    def rows(self, count: int, id_column: str = "", **columns) -> list[dict]:
        """Generate `count` rows, filling each column by sampling its list of values or calling its function."""
        return [
            {
                name: source() if callable(source) else self.one(source)
                for name, source in columns.items()
            }
            | ({id_column: row_id} if id_column else {})
            for row_id in range(count)
        ]

    def time(self) -> datetime:
        boundary = self.one(
            [
                NOW - self.one(LOOKBACK_OFFSETS),
                NOW,
                datetime.combine(self.one(DAYS), datetime.min.time()),
            ]
        )
        return boundary + self.one(TIMESTAMP_JITTER)

    def text(self, max_words: int = 12) -> str:
        return " ".join(self.random.choices(WORDS, k=self.random.randint(0, max_words)))

    def embedding(self) -> list | None:
        valid = [[self.random.gauss(0, 1) for _ in range(16)] for _ in range(8)]
        invalid = [
            None,
            [0.0] * 16,
            [1.0] * 15,
            [float("nan")] * 16,
            [float("inf")] + [1.0] * 15,
            [None] + [1.0] * 15,
        ]
        return self.one(
            [*valid, [1.0] * 16, [2.0] * 16, self.one(invalid), self.one(invalid)]
        )

    def search_filter(self, depth: int = 3) -> dict:
        if depth and self.random.random() < 0.6:
            return {
                self.one(["@and", "@or"]): [
                    self.search_filter(depth - 1) for _ in range(self.one([1, 2, 2, 3]))
                ]
            }
        invalid = [
            {"@and": []},
            {"@eq": {"title": "t"}},
            {"@eq": {"doc_type": 1}},
            {"@not": {}},
            {"@or": {}},
            {},
        ]
        valid = [
            {"@eq": {"doc_type": self.one(["brief", "client_note"])}},
            {"@eq": {"data_region": self.one(REGIONS[:-1])}},
            *(
                {"@contains": {"authorized_ids": self.one(ACCOUNTS[:-1])}}
                for _ in range(2)
            ),
        ]
        return self.one(invalid if self.random.random() < 0.05 else valid)

    def logged(self, rows: list[dict], timestamp_column: str) -> list[dict]:
        lags = [
            timedelta(minutes=minutes)
            for minutes in (0, 5, 45, 120, 180, 180, 2400, -6000)
        ]
        for row in rows:
            row["visible_at"] = (
                row[timestamp_column] + self.one(lags) + self.one(TIMESTAMP_JITTER)
            )
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def dim_client(self):
        return self.rows(
            9,
            "client_id",
            client_name=CLIENTS,
            vertical=["Retail", "Retail", "retail ", "Finance"],
            tier=["Enterprise", "SMB", "Gold"],
            data_region=REGIONS,
            contact_email=[
                "a@b.example",
                "a@b@c",
                "abc",
                "@c",
                "@@c",
                "a\nb@c",
                "",
                None,
            ],
        )

    def dim_campaign(self):
        return self.rows(
            20,
            "campaign_id",
            client_id=range(11),
            channel_name=CHANNELS,
            campaign_name=["Spring", "spring", "Autumn", "￮", "𝔘"],
            objective=["Retargeting", "Brand Awareness", "Other"],
            budget=_parse_decimals("0 0.01 100.05 1000 1000 9999999999.99"),
            start_date=DAYS,
            end_date=DAYS,
            status=["Active", "Active", "active", "Completed"],
        )

    def fact_daily_performance(self):
        return self.rows(
            300,
            "perf_id",
            campaign_id=range(22),
            channel_name=CHANNELS,
            channel_type=["Digital", "Video", "Print"],
            client_id=[1, 1, 1, *range(2, 11)],
            perf_date=DAYS,
            impressions=[0, 1, 25, 1000, 130, 9_000_000_000_000],
            clicks=[0, 0, 1, 1000, 1001],
            conversions=[0, 1, 5],
            spend=_parse_decimals("0 0 0.50 -0.50 200 1000 -200"),
            revenue=_parse_decimals("0 1 201 0.50 999999999.99"),
            daily_budget_allocation=_parse_decimals("0 16 400"),
        )

    def doc_revisions(self):
        return self.rows(
            160,
            "revision_id",
            doc_id=range(90),
            client_id=[1, 1, *range(11)],
            campaign_id=[None, *range(22)],
            doc_type=["brief", "client_note", "creative_copy"],
            title=["t", "T"],
            content_text=lambda: self.one([self.text(), self.text(), "budget pacing"]),
            created_date=DAYS,
            data_region=REGIONS,
            authorized_ids=lambda: self.some(ACCOUNTS, 4),
            embedding=self.embedding,
            is_deleted=[False] * 5 + [True],
            updated_at=self.time,
        )

    def agent_requests(self):
        def generate_token_counts_json() -> str | None:
            counts = [0, 1023, 1024, 150_000, 1.5, 2.0, "7", True, None]
            token_types = self.random.sample(
                ["input", "output", "cache_read_input", "other"], 3
            )
            return self.spoiled(
                json.dumps({token_type: self.one(counts) for token_type in token_types})
            )

        return self.rows(
            260,
            "request_id",
            start_time=self.time,
            user_name=USERS,
            role_name=VIEWER_ROLES,
            surface=["CLI", "CLI", "WEB", "DESKTOP", "API", "API", "cli"],
            model_name=["quill-large", "quill-small", "Quill-Small", None],
            tokens_granular=generate_token_counts_json,
            token_credits=[*_parse_decimals("0 10 0.000001 -3"), None],
            tool_name=["SEARCH", "SEARCH", "ANALYST", None],
            question=lambda: self.one(
                [self.text(3), self.text(3), "Spend per channel in May?", None]
            ),
            search_filter=lambda: self.spoiled(json.dumps(self.search_filter())),
            embedding=self.embedding,
        )

    def query_history(self):
        rows = self.rows(
            900,
            "number",
            query_text=STATEMENTS,
            query_type=["SELECT", "SELECT", "UNLOAD", None],
            user_name=USERS,
            role_name=[*ROLES, None],
            warehouse_name=["W", "W", "w", None],
            execution_status=["SUCCESS", "SUCCESS", "FAIL"],
            start_time=self.time,
            total_elapsed_time=[0, 1500, 18_000, 600_000, 600_001, 600_500, None],
            queued_overload_time=[0, -5, 1, 300_000, 4_000_000, 200_000_000, None],
            compilation_time=[499, 500, -500, None],
            bytes_sent_over_the_network=[0, -1, 10, 30, 31, 10**15, None, None, None],
            credits_used_cloud_services=[*_parse_decimals("0 0.000001"), None],
        )
        for row, statement in zip(rows[::20], cycle(JOINS)):
            row["query_text"] = statement
        return self.logged(
            [row | {"query_id": f"q{row['number']}"} for row in rows], "start_time"
        )

    def access_history(self):
        def generate_accessed_objects() -> list | None:
            entries = self.rows(
                3, object_name=TABLES, column_names=lambda: self.some(COLUMNS)
            )
            return self.some([*entries, None])

        def generate_modified_objects() -> list | None:
            entries = self.rows(
                2, object_name=TABLES, column_name=COLUMNS, source_columns=self.sources
            )
            return self.one([self.some([*entries, None]), None])

        rows = self.rows(
            140,
            "number",
            query_start_time=self.time,
            user_name=USERS,
            access_source=["NATIVE", "EXTERNAL_ENGINE", None],
            direct_objects_accessed=generate_accessed_objects,
            base_objects_accessed=generate_accessed_objects,
            objects_modified=generate_modified_objects,
        )
        return self.logged(
            [row | {"query_id": f"q{row['number'] * 7}"} for row in rows],
            "query_start_time",
        )

    def sources(self) -> list | None:
        return self.some(
            [
                *(
                    f"{self.one(TABLES[:-1])}.{self.one(COLUMNS[:-1])}"
                    for _ in range(3)
                ),
                None,
            ],
            2,
        )

    def login_history(self):
        rows = self.rows(
            400,
            "event_id",
            event_timestamp=self.time,
            user_name=USERS,
            client_ip=ADDRESSES,
            client_application_id=["emPOWERed", "notebook", None],
            is_success=["YES", "NO", "NO", "no"],
            first_authentication_factor=["PASSWORD", "OAUTH_ACCESS_TOKEN", None],
        )
        return self.logged(rows, "event_timestamp")

    def metering_history(self):
        return self.rows(
            400,
            "usage_id",
            account_name=["MAIN", "MAIN", "main", "SIDE"],
            service_type=SERVICES,
            start_time=self.time,
            warehouse_name=["W", "w", "X", "Y", None],
            resource_monitor=[
                "ANALYTICS",
                "DEV_TEAM",
                "ETL_WEEKLY",
                "ACCOUNT",
                "OTHER",
                None,
            ],
            query_id=[
                *(f"q{number}" for number in range(25)),
                "unknown",
                None,
                None,
                None,
            ],
            query_start_time=lambda: self.one([self.time(), self.time(), None]),
            credits_used=_parse_decimals("0 0.00005 10 10 20 25 40 -40 375"),
            credits_used_compute=_parse_decimals("0 0.000005 10 -1"),
            credits_used_cloud_services=[*_parse_decimals("0.5 3"), None],
            visible_at=self.time,
        )

    def account_users(self):
        names = [
            "ANA",
            "ana",
            "BO_",
            "SVC_LOADER",
            "SVCX",
            "R1",
            *(f"U{number}" for number in range(14)),
        ]
        rows = self.rows(
            len(names),
            login_name=["ana@staff.example", "ANA@staff.example", "bo", None],
            email=["ana@staff.example", "Bo@staff.example", None],
            default_role=[*VIEWER_ROLES, "PUBLIC", *TEAM_ROLES],
            disabled=["true", "false", "TRUE", None],
            account_ids=lambda: self.some(ACCOUNTS, 4),
            allowed_ip_list=lambda: self.some([*CIDR_RANGES, "0.0.0.0/0"]),
            credit_limits=[
                None,
                *self.rows(
                    5, cli=[-1, 0, 10, None], desktop=[0, 20], web=[-7, 30, None]
                ),
            ],
        )
        default_warehouses = cycle(["W", "w", "X", "W", "unused", None])
        return [
            row | {"user_name": name, "default_warehouse": warehouse}
            for row, name, warehouse in zip(rows, names, default_warehouses)
        ]

    def role_grants(self):
        def generate_grants(
            count: int, privileges: list, granted_on: str, **columns
        ) -> list[dict]:
            defaults = {
                "grantee_name": [*ROLES, "PUBLIC"],
                "granted_to": ["ROLE"] * 7 + ["USER"],
                "created_on": self.time,
            }
            return self.rows(
                count,
                privilege=privileges,
                granted_on=[granted_on],
                **defaults | columns,
            )

        def create_role_grant(grantee: str, granted_role: str) -> dict:
            return generate_grants(
                1,
                ["USAGE"],
                "ROLE",
                grantee_name=[grantee],
                granted_role=[granted_role],
                granted_to=["ROLE"],
            )[0]

        role_edges = [
            *zip(TEAM_ROLES, TEAM_ROLES[1:]),
            ("R13", "R9"),
            ("PUBLIC", "AI_FULL_USER"),
            ("AI_FULL_USER", "AI_X"),
        ]
        rows = [
            *(
                create_role_grant(grantee, granted_role)
                for grantee, granted_role in role_edges
            ),
            *generate_grants(5, ["USAGE"], "ROLE", granted_role=ROLES),
            *generate_grants(
                20,
                ["USAGE"],
                "ROLE",
                grantee_name=[*USERS[:-1], "U1"],
                granted_to=["USER"],
                granted_role=ROLES,
            ),
            *generate_grants(9, ["USAGE"], "AGENT", object_name=AGENTS),
            *generate_grants(9, ["LISTED"], "AGENT", object_name=[*AGENTS, None]),
            *generate_grants(
                7, ["USAGE"], "SCHEMA", object_name=["D.S", "D.T", "E.S", "D"]
            ),
            *generate_grants(
                5, ["USAGE"], "DATABASE", object_name=["D", "D", "E", "d"]
            ),
            *generate_grants(
                6,
                ["USAGE"],
                "MODEL",
                object_name=["quill-small", "quill-large", "Z", "ALL_MODELS", None],
            ),
            *generate_grants(
                8,
                [
                    "USE AI FUNCTIONS",
                    "USE AI FUNCTION AI_AGG",
                    "MANAGE GRANTS",
                    "OWNERSHIP",
                ],
                "ACCOUNT",
            ),
            *generate_grants(
                30,
                ["SELECT"],
                "TABLE",
                grantee_name=["R1", "R2"],
                object_name=[*TABLES, "DB.MART.UNREAD"],
            ),
        ]
        return rows + self.random.choices(rows, k=15)

    def spoiled(self, text: str) -> str | None:
        """Usually return the text unchanged; occasionally pad, truncate, append to, replace or null it."""
        return self.one(
            [
                *[text] * 25,
                f" {text} ",
                text[:-1],
                text[:9],
                f"{text} x",
                text * 2,
                "[1]",
                "",
                "  ",
                None,
            ]
        )

    def stage_lines(self):
        def generate_records(count: int, **fields) -> list[dict]:
            rows = self.rows(count, **fields)
            return [
                {
                    name: value
                    for name, value in row.items()
                    if self.random.random() < 0.95
                }
                for row in rows
            ]

        def generate_json_lines(count: int, **fields) -> list[str]:
            return [json.dumps(record) for record in generate_records(count, **fields)]

        def generate_snapshots(**fields) -> list[str]:
            return [
                json.dumps(generate_records(self.one(range(6)), **fields))
                for _ in range(25)
            ] + ["[null]", "{}"]

        def generate_csv_lines(count: int, *fields) -> list[str]:
            rows = (
                [str(self.one(field) or "") for field in fields] for _ in range(count)
            )
            lines = (
                ",".join(f'"{value}"' if "," in value else value for value in row)
                for row in rows
            )
            return [line + self.one([""] * 12 + [",", ",x"]) for line in lines] + [
                "end of report",
                "",
                None,
            ]

        columns = [
            f" {table}.{column}" for table in TABLES[:-1] for column in COLUMNS[:-1]
        ]
        question_ids = [*(f"e{number}" for number in range(12)), None]
        lines_by_folder = {
            "sessions": generate_json_lines(
                120,
                session_id=[*range(12), "5", 5.0, None],
                created_on=ISO_TIMES,
                user_name=USERS,
            ),
            "findings": generate_json_lines(
                120,
                finding_id=[*range(-7, 50), "7"],
                details=['say "x"\nagain', None],
                detected_at=ISO_TIMES,
                status=["OPEN", "OPEN", "OPEN", "open"],
                pushed=[False, False, False, True, None],
            ),
            "app_errors": [
                f"ERROR user_id=x user_id={user}7 user_id=BO_\t " for user in USERS * 3
            ],
            "endpoints": generate_snapshots(
                type=["STAGE", None],
                host=["a.example", "A.example"],
                port=[443, 80, "443", None],
            ),
            "egress": generate_snapshots(
                ipv4_prefix=CIDR_RANGES[:3] + [None],
                effective=ISO_TIMES,
                expires=ISO_TIMES,
            ),
            "metric_definitions": generate_json_lines(
                25,
                team=["A", "a", "B", 5],
                metric=["Net  Sales", " net\tsales", "margin", None],
                expression=["SUM(a)", "sum( A )\n", "sum(b)"],
                object_name=["db.mart.invoices", "DB.UNREAD.T", None],
            ),
            "eval_truth": generate_json_lines(
                16,
                question_id=question_ids,
                question=lambda: self.text(2),
                expected_tool=["SEARCH", None],
                min_value=[1, 1.5, None],
                max_value=[2, None],
                forbidden=lambda: self.some(["SURE", "Übel", None]),
                must_refuse=[True, False, None],
            ),
            "eval_runs": generate_json_lines(
                70,
                run=["baseline", "b/1 =", "", None],
                question_id=question_ids,
                tool=["SEARCH", None],
                value=[1, 2, 2.5, None],
                response=["unsure", "ÜBEL", "fine", None],
                refused=[True, False, None],
                error=[None, None, None, ""],
            ),
        }
        lines_by_folder = {
            name: [self.spoiled(text) for text in texts]
            for name, texts in lines_by_folder.items()
        }
        lines_by_folder |= {
            "roster": generate_csv_lines(
                25,
                [" Ana@staff.example", "bo@staff.example", "BO", "new", ""],
                ["A, B", ""],
                ["e", ""],
            ),
            "access_levels": generate_csv_lines(
                25,
                ["r1", " R1", "public", "r2", "x", ""],
                [*ROLES[1:3], "ai", ""],
                ["a, b", ""],
            ),
            "targets": generate_csv_lines(
                70,
                [*CLIENTS, " ACME  labs", "Nordwind", "zzz", ""],
                ["2026-06", "2026-05 ", "2026-06", "2026-13", "2026-6"],
                ["100", "0.5", "999999999999.99", "7.25", "1.", "-1", "1.234"],
            ),
            "ip_locations": generate_csv_lines(
                40,
                CIDR_RANGES,
                ["0.0", "48.1", "-48.1", "90", "north"],
                ["0.5", "179.9", "-179.9"],
            ),
            "column_tags": generate_csv_lines(
                14, TABLES, COLUMNS, ["PII", " PII ", "pii", "FINANCIAL"]
            ),
            "lineage": generate_csv_lines(12, columns, [*columns, ""]),
        }
        return [
            {
                "file_path": f"{folder}/{self.one('abB')}",
                "line_no": line_no * self.one([1, 4099]),
                "folder": folder,
                "account_name": self.one(["MAIN", "main", "SIDE", None]),
                "landed_at": NOW - self.one(LOOKBACK_OFFSETS),
                "line_text": text,
            }
            for folder, texts in lines_by_folder.items()
            for line_no, text in enumerate(texts, 1)
        ]

    def events(self):
        return self.rows(
            400,
            event_id=range(60),
            ts=lambda: self.one([*[self.time()] * 9, None]),
            user_id=[1] * 12 + [*range(-2, 30), None],
            event_type=["view", "click", "purchase", "View", None],
            props=lambda: self.spoiled(
                json.dumps({"k": self.one([1, 1, 1, 2, 3, "1", 1.0])})
            ),
        )

    def orders(self):
        prices = [1.25, -3.0, 1e9, float("nan"), float("inf"), None]
        return self.rows(
            60, "o_orderkey", o_custkey=[*range(20), None], o_totalprice=prices
        )

    def customer(self):
        balances = [1000.0, 1000.01, 5000.0, 5000.0, 5000.0, 5000.0, float("nan"), None]
        return self.rows(
            16, "c_custkey", c_nationkey=[0, 1, 2, 9, None], c_acctbal=balances
        )

    def nation(self):
        return self.rows(3, "n_nationkey", n_regionkey=[0, 1])

    def region(self):
        return [
            {"r_regionkey": 0, "r_name": "EAST"},
            {"r_regionkey": 1, "r_name": "WEST"},
        ]

    def doc_assignments(self):
        return self.rows(
            80, "assignment_id", doc_id=[1] * 20 + [*range(100)], account_id=ACCOUNTS
        )

    def business_questions(self):
        questions = [
            "Spend per channel in May?",
            " SPEND  per channel, in may",
            "Clicks in euros",
            "the brief",
        ]
        questions += ["", None]
        return self.rows(
            30, "question_id", asked_at=self.time, user_name=USERS, question=questions
        )


def _parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(amount) for amount in text.split()]
