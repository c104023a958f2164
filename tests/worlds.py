"""Small test datasets covering all tables, generated by seeded random sampling of edge-case values.

All names, emails, phone numbers, password hashes and secrets are synthetic test data.
"""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from snapferry.fleet.schema import (
    ROW_COUNT_COLUMNS,
    POLL_TABLES,
    SOURCE_TABLES,
    SYNC_NOTICE,
    TARGET_TABLES,
)
from snapferry.spec import TableSpec

Record = dict[str, Any]
Dataset = dict[str, list[Record]]

ALL_TABLES = (*SOURCE_TABLES, *POLL_TABLES, SYNC_NOTICE, *TARGET_TABLES)
NOW = datetime(2025, 7, 1)
SAMPLE_TIMESTAMPS = (
    None,
    datetime(2016, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    NOW + timedelta(minutes=9),
)
FLAG_VALUES = (1, 1, 1, 0, 2, None)
POLL_NUMBERS = (0, 3, 4, 7, 8, 20)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
EMOJI = "\N{GRINNING FACE}"


def write_rows(path: Path, spec: TableSpec, records: list[Record]) -> None:
    """Write records to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def write_dataset(output_dir: Path, dataset: Dataset) -> str:
    """Write all tables as Parquet. Tables missing from the dataset are written empty."""
    for spec in ALL_TABLES:
        write_rows(
            output_dir / f"{spec.name}.parquet", spec, dataset.get(spec.name, [])
        )
    return str(output_dir)


def account(user_id: int, **values: Any) -> Record:
    """Build a valid source account record."""
    defaults = {
        "company_id": 1,
        "email": f"u{user_id}@example.com",
        "password_hash": "hash",
        "activated": 1,
    }
    return {"user_id": user_id, **defaults, **values}


def device(unit_id: int, **values: Any) -> Record:
    """Build a valid source device record."""
    return {
        "unit_id": unit_id,
        "sim_card_no": f"SIM{unit_id}",
        "system_id": f"SYS{unit_id}",
        "activated": 1,
        **values,
    }


def grant(
    seq_key: int, user_id: int | None, unit_id: int | None, **values: Any
) -> Record:
    return {
        "seq_key": seq_key,
        "user_id": user_id,
        "unit_id": unit_id,
        "access_level": 1,
        **values,
    }


def add_poll_metadata(poll_no: int, records: list[Record]) -> list[Record]:
    return [
        {
            "poll_no": poll_no,
            "polled_at": NOW + timedelta(minutes=2 * poll_no),
            **record,
        }
        for record in records
    ]


def add_sync_notices(
    dataset: Dataset, stuck: tuple[int, ...], unannounced: tuple[int, ...] = ()
) -> Dataset:
    """Split each poll's expected row counts across two sync notices, skipping polls in `unannounced`.

    Polls in `stuck` overstate their device count by one, so they never complete. They may have no rows at all.
    """
    notices = []
    for poll_no in sorted({*POLL_NUMBERS, *stuck} - {*unannounced}):
        keys = {
            spec: {
                row[spec.key] for row in dataset[spec.name] if row["poll_no"] == poll_no
            }
            for spec in POLL_TABLES
        }
        row_counts = [
            {
                ROW_COUNT_COLUMNS[spec.name]: (len(keys[spec]) + offset) // 2
                for spec in POLL_TABLES
            }
            for offset in (0, 1)
        ]
        row_counts[0]["controller_rows"] += poll_no in stuck
        notices += add_poll_metadata(poll_no, row_counts)
    return {
        **dataset,
        SYNC_NOTICE.name: [
            {"notice_id": notice_id, **notice}
            for notice_id, notice in enumerate(notices)
        ],
    }


class _DatasetGenerator(random.Random):
    """Seeded generator of test records.

    IDs include zero, negative values and values beyond 32 bits. Some appear in no table, creating orphaned references.
    """

    user_ids = (-3, 0, *range(1, 45), 2**40)
    unit_ids = (-1, 0, *range(1, 30), 2**41)
    company_ids = (-2, 0, *range(1, 14), 2**33)

    def some(self, values: Any, fraction: float = 0.85) -> list[Any]:
        return [value for value in values if self.random() < fraction]

    def pick(self, *values: Any) -> Any:
        return self.choice(values)

    def email(self) -> str:
        address = f"{self.pick('ann', 'anne', 'zoë', EMOJI + 'nn')}{self.randrange(12)}@example.com"
        return self.pick(
            address,
            address,
            address,
            address.upper(),
            f"\t{address}{WIDE_SPACE}",
            f"{address} ",
        )

    def account(self, user_id: int) -> Record:
        phone = f"55501{self.randrange(40):03d}"
        return account(
            user_id,
            company_id=self.choice(self.company_ids),
            user_type_id=self.pick(1, 1, 22, 24, None),
            email=self.pick(
                *(self.email() for _ in range(12)), None, "", f" {NO_BREAK_SPACE}"
            ),
            mobile=self.pick(
                None,
                "",
                " ",
                "\t",
                "0000000000",
                "1234567",
                phone,
                f"({phone[:3]}) {phone[3:]}",
            ),
            user_name=self.pick(
                None,
                "",
                " ",
                "Ann",
                f"Firm {user_id}",
                EMOJI * 100,
                "Padded" + " " * 200,
            ),
            name=self.pick(None, "", "Zoë"),
            password_hash=self.pick("", "hash"),
            production=self.pick(0, 0, 1, 2, None),
            activated=self.choice(FLAG_VALUES),
            logo=self.pick(None, "", "a.png"),
            jw_code=self.pick(None, "", "A1"),
            is_phone_verified=self.choice(FLAG_VALUES),
            requires_two_factor_auth=self.pick(True, False, None),
            **{
                column: self.choice(SAMPLE_TIMESTAMPS)
                for column in ("last_login_time", "date_created", "last_update_date")
            },
        )

    def device(self, unit_id: int) -> Record:
        text_columns = (
            "firmware_version",
            "controller_model",
            "linux_time_zone_id",
            "site_location",
            "barcode",
            "cust_po",
        )
        return device(
            unit_id,
            serial_no=self.pick(None, 0, 7, 2**31 - 1, -(2**31)),
            sim_card_no=self.pick("", f"SIM{unit_id}"),
            acc_manager_id=self.pick(None, 0, *self.sample(self.user_ids, 8)),
            production_status=self.pick(None, 0, 3, 4),
            activated=self.choice(FLAG_VALUES),
            date_created=self.choice(SAMPLE_TIMESTAMPS),
            date_last_update=self.choice(SAMPLE_TIMESTAMPS),
            suburb=self.pick(
                None, "", " , ", "a, b,,a ", f"{WIDE_SPACE}A,x y\n,0", "line\nbreak"
            ),
            serials=self.pick(None, "", "s" * 200),
            notes=self.pick(None, "", 'it\'s "fine"\r\n', EMOJI * 20_000),
            **{
                column: self.pick(None, "", " ", "x", "x" * 50)
                for column in text_columns
            },
        )

    def grant(self, seq_key: int) -> Record:
        return grant(
            seq_key,
            self.pick(None, 1, 1, 2, *self.sample(self.user_ids, 12)),
            self.pick(None, 1, 2, 3, *self.sample(self.unit_ids, 8)),
            access_level=self.pick(0, 1, 7, None),
            send_sms_alarm=self.choice(FLAG_VALUES),
            send_email_alarm=self.pick("1", "true", "TRUE", " 1", "yes", "0", "", None),
        )

    def source(self) -> Dataset:
        return {
            "src_user": [self.account(user_id) for user_id in self.some(self.user_ids)],
            "src_controller": [
                self.device(unit_id) for unit_id in self.some(self.unit_ids)
            ],
            "src_assignment": [
                self.grant(seq_key) for seq_key in self.some(range(-2, 150))
            ],
        }

    def spoil_accounts(self, accounts: list[Record]) -> list[Record]:
        violations = [
            {"company_id": None},
            {"password_hash": None},
            {"company_id": None, "production": 1},
        ]
        max_lengths = {
            "email": 100,
            "mobile": 50,
            "user_name": 100,
            "name": 100,
            "logo": 255,
            "jw_code": 20,
        }
        violations += [
            {column: "x" * max_length + "\t"}
            for column, max_length in max_lengths.items()
        ]
        return [
            {**record, **self.pick({}, self.choice(violations))} for record in accounts
        ]

    def spoil_devices(self, devices: list[Record]) -> list[Record]:
        violations = [
            {"sim_card_no": None},
            {"system_id": None, "serial_no": 2**31},
            {"serial_no": -(2**31) - 1},
        ]
        violations += [
            {column: EMOJI * 256}
            for column in ("barcode", "serials", "site_location", "system_id")
        ]
        return [
            {**record, **self.pick({}, self.choice(violations))} for record in devices
        ]

    def polls(self, source: Dataset, invalid_table_by_poll: dict[int, str]) -> Dataset:
        """Generate polls in which rows change, disappear and reappear. Output is shuffled and includes duplicates."""
        record_factories = {
            "user": self.account,
            "controller": self.device,
            "assignment": self.grant,
        }
        violation_injectors = {
            "user": self.spoil_accounts,
            "controller": self.spoil_devices,
        }
        dataset: Dataset = {}
        for (name, make_record), spec in zip(
            record_factories.items(), SOURCE_TABLES, strict=True
        ):
            snapshot, poll_rows = source[spec.name], []
            for poll_no in POLL_NUMBERS:
                snapshot = [
                    make_record(record[spec.key]) if self.random() < 0.15 else record
                    for record in snapshot
                ]
                records = (
                    violation_injectors[name](snapshot)
                    if invalid_table_by_poll.get(poll_no) == name
                    else snapshot
                )
                for record in add_poll_metadata(poll_no, self.some(records, 0.9)):
                    poll_rows.append(
                        {
                            **record,
                            "polled_at": record["polled_at"]
                            + timedelta(seconds=self.random()),
                        }
                    )
            poll_rows += self.some(poll_rows, 0.2)
            self.shuffle(poll_rows)
            dataset[f"poll_{name}"] = poll_rows
        return dataset

    def target(self, source: Dataset) -> Dataset:
        """Generate target tables that satisfy only primary key and NOT NULL constraints.

        The data includes orphaned foreign keys and duplicates in unique columns.
        """
        emails = [
            record["email"] for record in source["src_user"] if record["email"]
        ] or ["old@example.com"]

        def pick_timestamps(*columns: str) -> Record:
            return {column: self.choice(SAMPLE_TIMESTAMPS) for column in columns}

        def pick_flags(*columns: str, values: tuple = (True, True, False)) -> Record:
            return {column: self.choice(values) for column in columns}

        def make_auth_keys() -> Record:
            return {
                "id": str(uuid.UUID(int=self.getrandbits(128))),
                "user_id": self.choice(self.user_ids),
            }

        users = [
            account(
                user_id,
                company_id=self.choice(self.company_ids),
                email=self.choice(emails),
                name="Ann",
                avatar=self.pick(None, "old.png", "x" * 300),
                roles=self.pick(
                    None,
                    [],
                    ["Operator"],
                    ["operator"],
                    ["super", None],
                    ["owner", "manager", "owner"],
                ),
                managed_company_ids=self.pick(
                    None, [], [1, 1, None], self.sample(self.company_ids, 4)
                ),
                linked_providers=self.pick(
                    [], ["alpha"], ["beta", None, "alpha", "beta"], ["Alpha"]
                ),
                **pick_flags("activated", "mfa_enabled"),
                **pick_flags(
                    "email_verified", "mobile_verified", values=(True, False, None)
                ),
                **pick_timestamps("last_login_time", "created_at", "updated_at"),
            )
            for user_id in self.some(self.user_ids)
        ]
        companies = [
            {
                "company_id": company_id,
                "company_name": f"Company {company_id}",
                "manager_id": self.pick(None, *self.sample(self.user_ids, 5)),
                **pick_flags("activated"),
                **pick_timestamps("created_at", "updated_at"),
            }
            for company_id in self.some(self.company_ids, 0.7)
        ]
        devices = [
            device(
                unit_id,
                owner_id=self.pick(None, *self.sample(self.user_ids, 5)),
                company_id=self.pick(None, 1, 1, *self.sample(self.company_ids, 3)),
                tags=self.pick(None, [], ["a", "b", "a"], ["b", None]),
                notes=self.pick(None, "old"),
                **pick_flags("activated"),
                **pick_timestamps("date_created", "date_last_updated"),
            )
            for unit_id in self.some(self.unit_ids)
        ]
        source_grants = {
            record["seq_key"]: record for record in source["src_assignment"]
        }
        base_grants = {
            key: self.pick(source_grants.get(key, {}), self.grant(key))
            for key in self.some(range(-2, 160), 0.7)
        }
        grants = [
            {
                "id": key,
                "user_id": base_grant.get("user_id") or 0,
                "unit_id": base_grant.get("unit_id") or 0,
                "permission": self.pick(0, 50, 100),
                **pick_flags(
                    "send_sms_alarm", "send_email_alarm", values=(True, False, None)
                ),
                **pick_timestamps("created_at", "updated_at"),
            }
            for key, base_grant in base_grants.items()
        ]
        return {
            "tgt_user": users,
            "tgt_company": companies,
            "tgt_controller": devices,
            "tgt_assignment": grants,
            "tgt_identity": [
                {
                    **make_auth_keys(),
                    "provider": self.pick("alpha", "beta"),
                    "provider_user_id": str(n),
                }
                for n in range(40)
            ],
            "tgt_mfa_factor": [
                {
                    **make_auth_keys(),
                    "factor_type": "totp",
                    **pick_flags("is_enabled", "is_verified", "is_primary"),
                }
                for _ in range(50)
            ],
        }


def dirty_world(seed: int = 1) -> Dataset:
    """Build a dataset where the source sync commits but the migration aborts. Two polls fail validation."""
    generator = _DatasetGenerator(seed)
    source = generator.source()
    dataset = {
        **source,
        **generator.target(source),
        **generator.polls(source, {3: "user", 8: "controller"}),
    }
    return add_sync_notices(dataset, stuck=(-1, 4, 5), unannounced=(20,))


def spoiled_world(seed: int = 2) -> Dataset:
    """Build a dataset that violates every type of validation rule, so the source and all polls are rejected."""
    generator = _DatasetGenerator(seed)
    source = generator.source()
    source["src_user"] = generator.spoil_accounts(source["src_user"])
    source["src_controller"] = generator.spoil_devices(source["src_controller"])
    return {
        **source,
        **generator.target(source),
        **generator.polls(source, dict.fromkeys(POLL_NUMBERS, "user")),
    }


def tidy_world(seed: int = 3) -> Dataset:
    """Build a dataset where all four migration steps commit."""
    generator = _DatasetGenerator(seed)
    accounts = [
        {
            **generator.account(n),
            **account(
                n, company_id=n % 5 + 1, production=int(n <= 5), user_name=f"Firm {n}"
            ),
        }
        for n in range(1, 20)
    ]
    source = {
        "src_user": accounts,
        "src_controller": [
            {**generator.device(n), "acc_manager_id": n % 12} for n in range(1, 25)
        ],
        "src_assignment": [
            {**generator.grant(n), "user_id": n % 19 + 1, "unit_id": n % 24 + 1}
            for n in range(60)
        ],
    }
    return {**source, **generator.target(source), **generator.polls(source, {})}


def drained_world(seed: int = 4) -> Dataset:
    """Build a dataset with an empty source and a populated target. Each poll table is missing one entire poll."""
    dataset = dirty_world(seed)
    for spec, missing_poll_no in zip(POLL_TABLES, (4, 7, 0), strict=True):
        dataset[spec.name] = [
            record
            for record in dataset[spec.name]
            if record["poll_no"] != missing_poll_no
        ]
    return {
        name: records
        for name, records in dataset.items()
        if not name.startswith("src_")
    }


DATASET_FACTORIES = {
    "dirty": dirty_world,
    "spoiled": spoiled_world,
    "tidy": tidy_world,
    "drained": drained_world,
    "empty": dict,
}
