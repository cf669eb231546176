import json
import random
import re
from ipaddress import IPv4Address

import pytest

from tallyward.network.address_changes import find_address_changes
from tallyward.network.allowlists import parse_egress_snapshots
from tallyward.plans import network
from tests.support import (
    sort_rows,
    read_input_rows,
    collect_sorted_rows,
    create_stage_lines_df,
)

CIDR_PATTERN = re.compile(r"\.".join([r"([0-9]{1,3})"] * 4) + "(?:/([0-9][0-9]?))?")


def covered_prefixes(entries: list[dict]) -> set[str]:
    """Return the network prefix of each valid CIDR entry as a bit string."""
    prefixes = set()
    for entry in entries:
        if cidr_match := CIDR_PATTERN.fullmatch(str(entry.get("ipv4_prefix"))):
            *octets, prefix_length = map(int, cidr_match.groups(32))
            if max(octets) < 256 and prefix_length <= 32:
                prefixes.add(
                    "".join(f"{octet:08b}" for octet in octets)[:prefix_length]
                )
    return prefixes


def subtract_prefixes(
    included: set[str], excluded: set[str], bits: str = ""
) -> list[str]:
    """Bisect the address space under `bits` to find the fewest CIDR blocks covering `included` minus `excluded`."""
    included, excluded = (
        {p for p in prefixes if p.startswith(bits) or bits.startswith(p)}
        for prefixes in (included, excluded)
    )
    if not included or any(len(prefix) <= len(bits) for prefix in excluded):
        return []
    if not excluded and any(len(prefix) <= len(bits) for prefix in included):
        return [bits]
    subnets = subtract_prefixes(included, excluded, bits + "0") + subtract_prefixes(
        included, excluded, bits + "1"
    )
    return [bits] if subnets == [bits + "0", bits + "1"] else subnets


def reference_changes(lines: list[dict]) -> list[tuple]:
    prefixes_by_account, changes = {}, []
    for line in sorted(
        lines, key=lambda line: (line["landed_at"], line["file_path"], line["line_no"])
    ):
        try:
            entries = (
                json.loads(line["line_text"] or "")
                if line["folder"] == "egress"
                else None
            )
        except ValueError:
            continue
        account = line["account_name"]
        if (
            account is None
            or not isinstance(entries, list)
            or not all(isinstance(entry, dict) for entry in entries)
        ):
            continue
        previous = prefixes_by_account.get(account, set())
        current = covered_prefixes(entries)
        prefixes_by_account[account] = current
        for change_type, blocks in (
            ("OPENED", subtract_prefixes(current, previous)),
            ("CLOSED", subtract_prefixes(previous, current)),
        ):
            for bits in blocks:
                cidr = f"{IPv4Address(int(bits.ljust(32, '0'), 2))}/{len(bits)}"
                changes.append(
                    (
                        line["file_path"],
                        line["line_no"],
                        cidr,
                        account,
                        change_type,
                        2 ** (32 - len(bits)),
                    )
                )
    return sort_rows(changes)


def create_snapshot_lines_df(spark, snapshots: list[str | None]):
    lines = [
        "[{" if text is None else [{"ipv4_prefix": entry} for entry in text.split()]
        for text in snapshots
    ]
    return create_stage_lines_df(
        spark, "egress", {"ranges.json": lines}, account="MAIN"
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_plan_matches_reference_implementation(spark, data_root, odd_dir, tables):
    data_dir = odd_dir if tables == "odd" else str(data_root / tables)
    actual = collect_sorted_rows(network.egress_address_changes(spark, data_dir))
    assert actual and actual == reference_changes(
        read_input_rows(data_dir, "stage_lines")
    )


def test_long_history_of_overlapping_ranges_matches_reference_implementation(
    spark, as_if_large
):
    rng = random.Random(2)
    snapshots = [
        " ".join(
            f"10.0.0.{rng.randrange(64)}/{rng.randint(27, 32)}"
            for _ in range(rng.randrange(12))
        )
        for _ in range(200)
    ]
    lines_df = create_snapshot_lines_df(spark, snapshots)
    assert collect_sorted_rows(
        find_address_changes(parse_egress_snapshots(lines_df))
    ) == reference_changes(lines_df.toArrow().to_pylist())


def test_changes_depend_on_address_coverage_not_cidr_notation(spark):
    snapshots = [
        "10.0.0.0/23",
        "010.000.001.077/24 10.0.0.0/24 10.0.0.5 10.0.2.0/33 office",
        None,
        "10.0.0.0/24 10.0.1.0/25 255.255.255.255",
        "",
        "0.0.0.0/1 128.0.0.0/1",
    ]
    changes_df = find_address_changes(
        parse_egress_snapshots(create_snapshot_lines_df(spark, snapshots))
    )
    assert collect_sorted_rows(
        changes_df, "line_no", "address_change", "ip_cidr_range", "address_count"
    ) == [
        (1, "OPENED", "10.0.0.0/23", 512),
        (4, "CLOSED", "10.0.1.128/25", 128),
        (4, "OPENED", "255.255.255.255/32", 1),
        (5, "CLOSED", "10.0.0.0/24", 256),
        (5, "CLOSED", "10.0.1.0/25", 128),
        (5, "CLOSED", "255.255.255.255/32", 1),
        (6, "OPENED", "0.0.0.0/0", 2**32),
    ]
