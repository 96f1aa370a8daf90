"""Test trained models on held-out data, and clustering and name grouping against brute-force results."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

from certloom.model import RECORD_KEYS
from certloom.plans.models.clusters import product_profile_clusters
from certloom.plans.models.name_groups import group_spellings
from certloom.plans.models.saved import load_model
from certloom.plans.models.slip import roadmap_slip_model, score_commitments
from certloom.plans.models.status import (
    missing_status_model,
    suggest_statuses,
    train_status_model,
)
from certloom.sources.tables import read_table
from tests.builders import (
    CERT_MAPPINGS,
    make_df,
    read_json_lines,
    june,
    make_record,
    collect_sorted_rows,
    read_input_rows,
)
from tests.compare import edit_distance


def test_slip_model_meets_holdout_auc_threshold_and_can_be_reloaded(
    spark, medium_dir, output
):
    scored_df = roadmap_slip_model(spark, medium_dir, output.path)
    predictions = collect_sorted_rows(scored_df, "slipped", "slip_probability")
    positive_scores, negative_scores = (
        np.array([score for label, score in predictions if label is target])
        for target in (True, False)
    )
    auc = (
        np.mean(np.sign(positive_scores[:, None] - negative_scores[None, :])) / 2 + 0.5
    )
    assert auc >= 0.68
    assert all(0 <= score <= 1 for _, score in predictions)

    (metrics,) = read_json_lines(*output.paths("quality"))
    assert metrics["held_out_promises"] == len(positive_scores) + len(negative_scores)
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    commitments_df = read_table(spark, medium_dir, "inventory_records").join(
        scored_df.select(*RECORD_KEYS), list(RECORD_KEYS)
    )
    rescored_df = score_commitments(commitments_df, load_model(output))
    assert collect_sorted_rows(
        rescored_df, *RECORD_KEYS, "slip_probability"
    ) == collect_sorted_rows(scored_df.drop("slipped"))


def test_slip_labels_use_next_snapshot_and_single_class_gives_default_probability(
    spark, tables
):
    def make_commitment(day, row_idx, product, quarter="Q4FY26"):
        return make_record(1, june(day), row_idx, product, "On Roadmap", quarter)

    records = [
        make_commitment(1, 0, "Slips"),
        *(
            make_commitment(2, row_idx, product)
            for row_idx, product in enumerate(
                ["Slips", "Met", "Gone", "Sooner", "Slips"]
            )
        ),
        make_commitment(3, 0, "Slips", "Q1FY27"),
        make_commitment(3, 1, "Sooner", "Q3FY26"),
        make_commitment(3, 2, "Undated", "TBD"),
        make_record(1, june(3), 3, "Met"),
    ]
    assert collect_sorted_rows(
        roadmap_slip_model(spark, tables(inventory_records=records)).drop(
            "inventory_id"
        )
    ) == [
        (june(2), 0, True, 0.5),
        (june(2), 1, False, 0.5),
        (june(2), 2, None, 0.5),
        (june(2), 3, False, 0.5),
        (june(3), 0, None, 0.5),
        (june(3), 1, None, 0.5),
    ]


def test_status_model_is_accurate_on_latest_snapshots_and_case_insensitive(
    spark, medium_dir, output
):
    result_df = missing_status_model(spark, medium_dir, output.path)
    predictions = collect_sorted_rows(
        result_df, "stated_status", "suggested_status", "confidence"
    )
    assert (
        np.mean([label == prediction for label, prediction, _ in predictions if label])
        >= 0.8
    )
    assert all(0.25 <= confidence <= 1 for *_, confidence in predictions)

    notes_df = make_df(spark, "notes string", [("audit booked",), ("AUDIT Booked",)])
    upper, lower = collect_sorted_rows(suggest_statuses(notes_df, load_model(output)))
    assert upper[1:] == lower[1:] and upper[1] == "On Roadmap"


def test_status_model_handles_few_or_no_training_labels(spark, tables):
    exempt_record = make_record(1, june(1), 0, status="Not Applicable", notes="exempt")
    fallback_df = missing_status_model(spark, tables(inventory_records=[exempt_record]))
    assert collect_sorted_rows(fallback_df) == [
        (1, 0, "Not Applicable", "Not Compliant", 0.25)
    ]

    invalid_status_record = make_record(1, june(1), 1, status="odd", notes="x")
    model = train_status_model(
        make_df(spark, "inventory_records", [exempt_record, invalid_status_record])
    )
    assert collect_sorted_rows(
        suggest_statuses(make_df(spark, "notes string", [("?!",)]), model)
    ) == [("?!", "Not Applicable", 1.0)]


def test_clusters_are_compact_and_distances_match_recomputed_centroids(
    spark, medium_dir, output
):
    certifications = [
        entry["certification"] for entry in read_input_rows(medium_dir, "cert_mappings")
    ]
    records = sorted(
        read_input_rows(medium_dir, "inventory_records"),
        key=lambda record: record["snapshot_ts"],
    )
    latest_ts_by_inventory = {
        record["inventory_id"]: record["snapshot_ts"] for record in records
    }
    compliance_flags = defaultdict(lambda: defaultdict(list))
    for record in records:
        is_current = (
            record["snapshot_ts"] == latest_ts_by_inventory[record["inventory_id"]]
        )
        if (
            is_current
            and record["product"]
            and record["certification"] in certifications
        ):
            flags_by_certification = compliance_flags[
                record["inventory_id"], record["product"]
            ]
            flags_by_certification[record["certification"]].append(
                record["compliance_status"] == "Compliant"
            )

    result = collect_sorted_rows(
        product_profile_clusters(spark, medium_dir, output.path)
    )
    assert [row[:2] for row in result] == sorted(compliance_flags)
    profiles = np.array(
        [
            [np.mean(compliance_flags[row[:2]].get(name, 0)) for name in certifications]
            for row in result
        ]
    )
    certification_counts, clusters, distances = map(
        np.array, zip(*(row[2:] for row in result))
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)

    assert list(certification_counts) == list((profiles > 0).sum(axis=1))
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(result)), clusters], abs=1e-6
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.95
    assert (distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    for summary in output.read("clusters").collect():
        assert summary.products == (clusters == summary.cluster).sum()
        assert summary.mean_profile == pytest.approx(
            dict(zip(certifications, centroids[summary.cluster]))
        )


@pytest.mark.parametrize("products", [[], ["P"], ["P", "Q"]])
def test_clustering_handles_few_or_no_products(spark, tables, products):
    records = [
        make_record(1, june(1), row_idx, product)
        for row_idx, product in enumerate(["", *products])
    ]
    clustered_df = product_profile_clusters(
        spark, tables(inventory_records=records, cert_mappings=CERT_MAPPINGS)
    )
    assert collect_sorted_rows(clustered_df) == [
        (1, product, 1, 0, 0.0) for product in products
    ]


def test_name_groups_match_brute_force_pairwise_comparison(spark, small_dir):
    similar_names = [
        "abcdefgh",
        "abcdefgX",
        "abcdefYX",
        "abcdefYXZ",
        "😀abcdefYXZ",
        "abcdefg",
        "ABC\u00a0DEFG",
        "bacdefgh",
    ]
    names = [
        *similar_names,
        "aaaaaaaa",
        "aaaaaaaaa",
        "Ärger 12",
        "ärger 12",
        " ",
        "\t",
        "",
        None,
        "abcdefYX",
    ]
    names += [
        record["product"] for record in read_input_rows(small_dir, "inventory_records")
    ]
    counts = Counter(filter(None, names))
    normalized = {
        name: "".join(name.split()).encode().lower().decode() for name in counts
    }
    groups = {name: {name} for name in counts}
    for left, right in itertools.combinations(counts, 2):
        max_distance = (
            1 if min(len(normalized[left]), len(normalized[right])) >= 8 else 0
        )
        if edit_distance(normalized[left], normalized[right]) <= max_distance:
            merged_group = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged_group, merged_group))

    expected = [
        (name, counts[name], max(sorted(group), key=counts.get), len(group))
        for name, group in groups.items()
    ]
    products_df = make_df(
        spark, "product string", [(name,) for name in names]
    ).repartition(length("product"))
    assert collect_sorted_rows(group_spellings(products_df)) == sorted(expected)
