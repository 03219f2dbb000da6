"""Tests for identity resolution and address standardization. All names and misspellings are synthetic."""

import random
from datetime import date
from unittest import mock

import pytest

from kinfold import StoredTables
from kinfold.plans.identity import accuracy, duplicates, jobs
from kinfold.plans.identity.records import clean_customer_records
from kinfold.plans.quality import jobs as quality
from tests.support import (
    assert_matches_definition,
    to_multiset,
    run_sql_definition,
    person,
    write_tables,
)


def test_relaxed_matching_assigns_expected_tiers(spark, tmp_path):
    variants = [
        person(" wąs-żuk ", fname="Żaneta Maria Małgorzata"),
        person("Was-Zuk", fname="Zaneta Maria Malgorzata"),
        person("Wąs Żuk", fname="Żaneta Maria Małgorz"),
        person("Żaneta Maria Małgorz", fname="Wąs-Żuk"),
        person("Wąs-Żak", fname="Żaneta Maria Małgorzata"),
    ]
    data_dir = write_tables(
        tmp_path,
        a_customers=[(9, *person("Wąs-Żuk", fname="Żaneta Maria Małgorzata"), "1")],
        b_customers=[
            (custid, *identity) for custid, identity in enumerate(variants, start=1)
        ],
    )
    assert to_multiset(jobs.match_relaxed_identities(spark, data_dir)) == to_multiset(
        ("A", 9, "B", tier, tier) for tier in range(1, 5)
    )


def test_edit_distance_is_computed_in_characters_per_field(spark, tmp_path):
    variants = [
        person("Wąs"),
        person("Was"),
        person("Was", fname="Lucja"),
        person("jaWąs", fname="Łuc"),
    ]
    data_dir = write_tables(
        tmp_path,
        a_customers=[
            (9, *person("Wąs"), "1"),
            (8, *person("Wąs", postcode="90002"), "1"),
        ],
        b_customers=[(custid, *identity) for custid, identity in enumerate(variants)],
    )
    assert to_multiset(jobs.match_fuzzy_identities(spark, data_dir)) == to_multiset(
        ("A", 9, "B", edits, edits) for edits in range(3)
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_near_duplicate_detection_has_no_false_positives_and_high_recall(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    actual = to_multiset(jobs.approx_similar_identities(spark, data_dir))
    expected = to_multiset(run_sql_definition(data_dir, "similar_identities"))
    assert actual <= expected
    assert actual.total() >= 0.97 * expected.total() > 0


@pytest.mark.parametrize(
    "limits", [(1, 1), (3, 1), (duplicates.MAX_SUBSET_IDENTITIES, 1), (3, 9), ()]
)
def test_duplicate_accounts_sharing_multiple_identities_are_counted_once(
    spark, tmp_path, limits
):
    rng = random.Random(1)
    account_identities = [
        (custid, rng.randrange(25))
        for custid in range(60)
        for _ in range(rng.choice([1, 2, 3, 5, 12]))
    ]
    data_dir = write_tables(
        tmp_path,
        b_customers=[
            (custid, *person(f"N{name}")) for custid, name in account_identities
        ],
    )
    result_df = duplicates.duplicate_accounts(
        clean_customer_records(StoredTables(spark, data_dir)), *limits
    )
    assert_matches_definition(result_df, data_dir, "duplicate_accounts")


def test_accounts_with_identical_identity_sets_are_counted_without_enumerating_pairs(
    spark, tmp_path
):
    names = range(duplicates.MAX_SUBSET_IDENTITIES + 1)
    account_ids = range(20_000)
    data_dir = write_tables(
        tmp_path,
        b_customers=[
            (custid, *person(f"N{name}")) for custid in account_ids for name in names
        ],
    )
    assert to_multiset(jobs.duplicate_accounts(spark, data_dir)) == to_multiset(
        ("B", custid, 0, 19_999) for custid in account_ids[1:]
    )


def test_extra_identities_do_not_cause_join_explosion_in_large_duplicate_group(
    spark, tmp_path
):
    names = range(duplicates.MAX_SUBSET_IDENTITIES + 1)
    account_ids = range(20_000)
    rows = [
        (custid, *person(f"N{name}"))
        for custid in account_ids
        for name in (*names, f"Group{custid // 40}")
    ]
    rows += [(custid, *person(f"Pair{(custid + 1) // 2}")) for custid in range(20_001)]
    with mock.patch.object(
        duplicates, "pair_join", wraps=duplicates.pair_join
    ) as pair_join_spy:
        actual = to_multiset(
            jobs.duplicate_accounts(spark, write_tables(tmp_path, b_customers=rows))
        )
    expected_tail = [("B", 19_999, 0, 20_000), ("B", 20_000, 19_999, 1)]
    assert actual == to_multiset(
        [*(("B", custid, 0, 19_999) for custid in account_ids[1:-1]), *expected_tail]
    )
    assert [call.args[0].count() for call in pair_join_spy.call_args_list] == [
        500 * (len(names) + 1),
        0,
    ]


def test_match_rules_are_scored_against_latest_label_per_pair(spark, tmp_path):
    earlier_date = date(2023, 1, 1)
    later_date = date(2023, 1, 2)
    reviews = [
        (1, 1, None, False, earlier_date),
        (1, 1, None, True, earlier_date),
        (1, 1, None, None, later_date),
        (1, 2, None, True, later_date),
        (1, 2, None, False, earlier_date),
        (1, 3, None, False, earlier_date),
        (1, None, 1, True, earlier_date),
        (1, 99, None, True, earlier_date),
        (None, 3, 1, False, earlier_date),
        (1, 1, 1, False, later_date),
    ]
    data_dir = write_tables(
        tmp_path,
        a_customers=[(1, *person("Wąs"), "1")] * 2,
        b_customers=[
            (1, *person("wąs")),
            (1, *person("Wąs", "Wólka 9")),
            (2, *person("Was")),
            (3, *person("Wąż")),
        ],
        cust_info=[(1, *person("Wąs", "Wólka 9"), 1, "O", "")],
        match_reviews=[
            (review_id, *review) for review_id, review in enumerate(reviews)
        ],
    )
    assert to_multiset(jobs.match_rule_accuracy(spark, data_dir)) == to_multiset(
        [
            ("exact", 1, 0, 3, 2, 1.0, 0.25),
            ("relaxed", 2, 0, 2, 2, 1.0, 0.5),
            ("fuzzy", 2, 1, 2, 1, 2 / 3, 0.5),
            ("clustered", 2, 0, 2, 2, 1.0, 0.5),
        ]
    )


def test_identity_clusters_link_accounts_transitively_across_address_changes(
    spark, tmp_path
):
    identities = [
        person("Wąs", street=f"Wólka {house_number}") for house_number in range(41)
    ]
    data_dir = write_tables(
        tmp_path,
        a_customers=[
            (7, *person("Wąs", street=""), "1"),
            (8, *person("Wąs", street=""), "1"),
        ],
        b_customers=[
            (custid, *identities[custid + offset])
            for custid in range(40)
            for offset in (0, 1)
        ],
        cust_info=[(7, *identities[-1], 1, "O", "")],
    )
    expected = [("A", 7, "A", 7, 1), ("A", 8, "A", 8, 1), ("C", 7, "B", 0, 41)]
    assert to_multiset(jobs.identity_clusters(spark, data_dir)) == to_multiset(
        expected + [("B", n, "B", 0, 41) for n in range(40)]
    )


def test_street_addresses_are_parsed_into_components(spark, tmp_path):
    expected = [
        ("ŁÓDŹ, UL. 3 MAJA 12A M. 03", True, "ŁÓDŹ", "UL", "3 MAJA", "12A", "03"),
        ("WÓLKA MAŁA 7/2", True, "WÓLKA MAŁA", None, None, "7", "2"),
        ("ULICA DŁUGA 1", True, None, "UL", "DŁUGA", "1", None),
        ("OPL. AL.PL. X 5", True, "OPL.", "AL", "PL. X", "5", None),
        ("ŁÓDŹ ULICA 5", True, "ŁÓDŹ ULICA", None, None, "5", None),
        ("ŁÓDŹ UL. DŁUGA 12AB", False, None, None, None, None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        b_customers=[(1, *person("Wąs", street=row[0].lower())) for row in expected],
    )
    assert to_multiset(quality.split_street_address(spark, data_dir)) == to_multiset(
        expected
    )


def test_corrects_misspellings_and_preserves_similar_valid_street(spark, tmp_path):
    residents = [
        (custid, *person(f"N{custid}", street=f"Łódź ul. Mickiewicza {custid}/2"))
        for custid in range(12)
    ]
    cases = {
        100: (
            "N1",
            "Łódź ul. Mickeiwicza 1/2",
            "ŁÓDŹ UL. MICKIEWICZA 1/2",
            "street_name",
        ),
        101: (
            "Other",
            "Lodz, ulica Mickiewicza 30 m. 4",
            "ŁÓDŹ UL. MICKIEWICZA 30/4",
            "post_town",
        ),
        102: ("Other", "Łódź ul. Mackiewicza 1/2", "ŁÓDŹ UL. MACKIEWICZA 1/2", ""),
        103: ("Other", "poste restante", "POSTE RESTANTE", ""),
        104: ("Other", None, None, ""),
    }
    rows = residents + [
        (custid, *person(lname, street))
        for custid, (lname, street, *_) in cases.items()
    ]
    result = quality.canonical_addresses(
        spark, write_tables(tmp_path, b_customers=rows)
    ).collect()
    assert len(result) == len(rows)
    assert {
        row.id: (row.canonical_street_address, row.corrected)
        for row in result
        if row.id in cases
    } == {custid: case[2:] for custid, case in cases.items()}
    assert all(
        row.canonical_street_address == row.street_address
        for row in result
        if row.id not in cases
    )


def test_corrects_injected_typos_and_preserves_similar_valid_names(spark, tmp_path):
    rng, cases = random.Random(2), []

    def generate_name():
        return "".join(
            rng.choice("BDGKLMNPRSTWZ") + rng.choice("AEIOUY") for _ in range(4)
        )

    def inject_typo(name):
        position = rng.randrange(1, len(name) - 1)
        return (
            name[:position]
            + rng.choice(["", "X", " " + name[position]])
            + name[position + 1 :]
        )

    for postcode in range(10_000, 10_040):
        town, street = generate_name(), generate_name()
        cases += [(postcode, f"{town} UL. {street}", None)] * 25
        cases += [
            (postcode, f"{inject_typo(town)} UL. {street}", f"{town} UL. {street}")
        ]
        cases += [
            (postcode, f"{town} UL. {inject_typo(street)}", f"{town} UL. {street}")
        ]
        cases += [(postcode, f"{town} UL. {street}K", None)] * 4 + [
            (postcode + 500, f"{town}C UL. {street}C", None)
        ]
    cases += [(40_000, "Ł ĄKA", "ŁĄKA")]
    cases += (
        [(20_000, "ŁĄKA", None)] * 40
        + [(20_000, "LAKA", "ŁĄKA")]
        + [(30_000, "LAKA", None)] * 30
    )
    rows = [
        (n, *person(f"N{n}", f"{address} {n}", postcode=str(code)))
        for n, (code, address, _) in enumerate(cases)
    ]
    result = quality.canonical_addresses(
        spark, write_tables(tmp_path, b_customers=rows)
    ).collect()
    actual = {(row.id, row.canonical_street_address) for row in result if row.corrected}
    expected = {
        (n, f"{correction} {n}")
        for n, (_, _, correction) in enumerate(cases)
        if correction
    }
    assert actual == expected


def test_voivodships_normalize_to_sixteen_canonical_values(spark, medium_data):
    result = (
        quality.canonical_addresses(spark, medium_data)
        .dropna(subset="voivodship")
        .collect()
    )
    assert (
        len({row.canonical_voivodship for row in result})
        == 16
        < len({row.voivodship for row in result})
    )


def test_match_rules_use_only_reviewed_accounts_but_clustering_uses_all(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        a_customers=[(custid, *person(f"N{custid}"), "1") for custid in range(1_000)],
        b_customers=[(1, *person("N1", "Polna 77"))],
        cust_info=[
            (1, *person("N1", street), 9, "O", "")
            for street in ("ul. Śląska 1", "Polna 77")
        ],
        match_reviews=[(1, 1, 1, None, True, date(2023, 1, 1))],
    )
    with mock.patch.object(accuracy, "_links", wraps=accuracy._links) as links_spy:
        scores_df = jobs.match_rule_accuracy(spark, data_dir).select(
            "match_rule", "true_links"
        )
    assert dict(scores_df.collect()) == {
        "exact": 0,
        "relaxed": 0,
        "fuzzy": 0,
        "clustered": 1,
    }
    assert links_spy.call_args.args[1].count() < 100
