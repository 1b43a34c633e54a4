"""Test that duplicates are clustered together and texts that only share a passage are not."""

from ledgerlens.llm.copy_groups import cluster_duplicates, sample_groups
from tests.comparing import to_sorted_rows
from tests.llm.made_up import documents, make_random_text


def test_clusters_only_exact_and_near_duplicates_and_samples_one_per_group(spark):
    duplicate_rows = [
        (n, f"{make_random_text('copied', 100)} edit{n % 50}") for n in range(100)
    ]
    distinct_rows = [
        (n, f"{make_random_text('notice', 30)} {make_random_text(n, 60)}")
        for n in range(100, 300)
    ]
    docs_df = documents(
        spark, [*duplicate_rows, *distinct_rows, (300, None), (301, " ")]
    )
    members_df = cluster_duplicates(docs_df, "doc_id")
    group_by_doc_id = dict(to_sorted_rows(members_df.select("doc_id", "group")))
    assert len({group_by_doc_id[n] for n in range(100)}) == 1
    assert group_by_doc_id[300] == group_by_doc_id[301]
    assert (
        len(set(group_by_doc_id.values()))
        == sample_groups(docs_df, members_df, 202, seed=1).count()
        == 202
    )
