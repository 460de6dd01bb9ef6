import json
from functools import partial

import pytest

from foldersift.ingest.crawl import crawl
from foldersift.ingest.decode import decode_sightings
from foldersift.plans import crawling
from foldersift.plans.crawling import (
    crawl_users,
    build_requests,
    build_restart_requests,
    get_unfinished_requests,
)
from foldersift.schemas import PAGES, REQUESTS
from foldersift.sources.landing import Landing
from foldersift.sources.service import LiveService, SavedResponses
from tests.support.tables import df_from_dicts, page, collect_sorted_rows


def healthy_service(user, token, fields, search):
    """Simulate an API with three pages per user. Pagination for ``loop`` cycles back to page two."""
    next_token = {None: "t1", "t1": "t2", "t2": "t1" if user == "loop" else ""}[token]
    record = {"id": f"{user}/{token}", "name": f"{fields} where {search}"}
    return json.dumps({"files": [record], "nextPageToken": next_token})


def failing_service(user, token, fields, search):
    if user == "down" and token == "t2":
        raise ConnectionError("reset")
    if user == "denied":
        return '{"error": {"code": 403}}'
    return healthy_service(user, token, fields, search)


def test_failed_listings_are_isolated_and_restartable(spark, warehouse):
    landing = Landing.temporary(spark, PAGES)
    requests_df = build_requests(
        spark, 1, ["fine", "down", "denied", "loop", "late"], {"late": "t2"}
    )
    service = LiveService(failing_service, connections=2, pause_seconds=0)
    outcomes_df = crawl_users(
        requests_df, service, landing, warehouse, "id,name", "starred"
    )
    assert collect_sorted_rows(
        outcomes_df, "user_email", "page_count", "status", "stop_token"
    ) == [
        ("denied", 0, "failed", None),
        ("down", 2, "failed", "t2"),
        ("fine", 3, "complete", None),
        ("late", 1, "complete", None),
        ("loop", 3, "loop", "t1"),
    ]
    assert (
        collect_sorted_rows(decode_sightings(landing.read()), "name")
        == [("id,name where starred",)] * 9
    )

    service = LiveService(healthy_service, connections=2)
    outcomes_df = crawl_users(
        build_restart_requests(warehouse, 2), service, landing, warehouse
    )
    assert collect_sorted_rows(outcomes_df, "user_email", "page_count", "status") == [
        ("denied", 3, "complete"),
        ("down", 1, "complete"),
    ]
    landed_rows = collect_sorted_rows(
        decode_sightings(landing.read()), "fetch_id", "id"
    )
    assert (
        len(dict(landed_rows))
        == len({file_id for _, file_id in landed_rows})
        == len(landed_rows)
        == 13
    )


def logged_service(log, user, token, fields, search):
    with open(log, "a") as log_file:
        log_file.write(f"{user}/{token}\n")
    return healthy_service(user, token, fields, search)


@pytest.mark.parametrize("after_writing", [False, True])
def test_crawl_interrupted_mid_step_does_not_refetch_landed_pages(
    spark, warehouse, tmp_path, stop_once_at, after_writing
):
    landing = Landing(spark, str(tmp_path / "landing"), PAGES)
    log_path = tmp_path / "fetched"
    service = LiveService(
        partial(logged_service, log_path), 2, listings_per_step=2, pages_per_step=2
    )
    stop_once_at("followed_tokens", after_writing)
    with pytest.raises(InterruptedError):
        crawl_users(
            build_requests(spark, 1, ["ann", "bob", "cy"]), service, landing, warehouse
        )
    assert landing.read().count() == 4

    outcomes_df = crawl_users(
        get_unfinished_requests(warehouse), service, landing, warehouse
    )
    assert (
        collect_sorted_rows(outcomes_df, "page_count", "record_count", "status")
        == [(3, 3, "complete")] * 3
    )
    landed_ids = [
        file_id
        for (file_id,) in collect_sorted_rows(decode_sightings(landing.read()), "id")
    ]
    assert sorted(log_path.read_text().split()) == landed_ids == sorted(set(landed_ids))
    assert collect_sorted_rows(
        landing.read().where("user_email = 'ann'"), "page_no"
    ) == [(0,), (1,), (2,)]


def test_detects_pagination_loop_across_steps(spark, warehouse):
    landing = Landing.temporary(spark, PAGES)
    service = LiveService(healthy_service, connections=1, pages_per_step=2)
    outcomes_df = crawl_users(
        build_requests(spark, 1, ["loop"]), service, landing, warehouse
    )
    assert collect_sorted_rows(outcomes_df, "page_count", "status", "stop_token") == [
        (3, "loop", "t1")
    ]
    assert landing.read().count() == 3


def test_restart_token_is_preserved_after_crawling_other_users_with_nested_field_mask(
    spark, warehouse
):
    landing = Landing.temporary(spark, PAGES)
    fields = "id,permissions(id,role)"
    service = LiveService(failing_service, connections=1, pause_seconds=0)
    crawl_users(build_requests(spark, 1, ["down"]), service, landing, warehouse)
    with pytest.raises(ValueError, match="new run id"):
        crawl_users(build_requests(spark, 1, ["bob"]), service, landing, warehouse)
    crawl_users(build_requests(spark, 2, ["bob"]), service, landing, warehouse, fields)
    assert collect_sorted_rows(build_restart_requests(warehouse, 3)) == [
        (3, 0, "down", "t2")
    ]
    names = collect_sorted_rows(
        decode_sightings(landing.read().where("run_id = 2")), "name"
    )
    assert names == [(f"{fields} where None",)] * 3


def test_long_listing_follows_tokens_until_missing_page(spark):
    pages = [
        page(
            n, [{"id": "a"}], next_token=f"t{n + 1}", page_token=f"t{n}" if n else None
        )
        for n in range(700)
        if n != 600
    ]
    requests_df = df_from_dicts(
        spark, REQUESTS, [{"run_id": 1, "user_ord": 0, "user_email": "ann"}]
    )
    result = crawl(requests_df, SavedResponses(df_from_dicts(spark, PAGES, pages)))
    assert collect_sorted_rows(result.outcomes) == [
        (1, 0, "ann", 600, 600, "unanswered", "t600")
    ]
    assert collect_sorted_rows(result.pages, "fetch_id") == [(n,) for n in range(600)]


def make_page_chain(spark, page_count):
    """Build synthetic pages for one listing, linked by next-page tokens."""
    pages = [
        page(n, [], next_token=f"t{n + 1}", page_token=f"t{n}" if n else None)
        for n in range(page_count)
    ]
    return df_from_dicts(spark, PAGES, pages)


def test_short_step_pass_count_is_independent_of_listing_length(spark, saved_rows):
    def count_passes(page_count):
        saved_rows.clear()
        source = SavedResponses(make_page_chain(spark, page_count), pages_per_step=2)
        outcomes_df = crawl(build_requests(spark, 1, ["ann"]), source).outcomes
        assert collect_sorted_rows(
            outcomes_df, "page_count", "status", "stop_token"
        ) == [(2, "running", "t2")]
        return len(saved_rows)

    assert count_passes(40) == count_passes(3)


def test_returns_tokens_without_rescanning_dirty_pages(spark):
    pages = [
        *[page(1, [], "t1"), page(2, [], ">", page_token="t1")] * 2,
        page(3, [], page_token=""),
        page(4, [], "t3", page_token=">", user_email=None),
        page(5, [], "t4", page_token="t3") | {"fetch_id": None},
        page(6, [], page_token="t4", body=None),
        page(7, [], user_ord=None),
    ]
    landing = Landing.temporary(spark, PAGES).deliver(
        df_from_dicts(spark, PAGES, pages)
    )
    result = crawl(build_requests(spark, 1, ["ann"]), SavedResponses(landing.read()))
    expected = [(1, 0, None), (1, 0, ">"), (1, 0, "t1")]
    assert (
        collect_sorted_rows(result.tokens)
        == collect_sorted_rows(result.pages, *result.tokens.columns)
        == expected
    )
    assert not result.tokens.inputFiles()


def test_restart_after_clean_stop_does_not_parse_landed_pages(
    spark, warehouse, monkeypatch
):
    landing = Landing.temporary(spark, PAGES)
    crawled_sources = []
    source = SavedResponses(make_page_chain(spark, 3), pages_per_step=1)
    crawl_users(
        build_requests(spark, 1, ["ann"]), source, landing, warehouse, max_steps=1
    )

    def spy_on_crawl(cursors, page_source, *args):
        crawled_sources.append(page_source)
        return crawl(cursors, page_source, *args)

    monkeypatch.setattr(crawling, "crawl", spy_on_crawl)
    outcomes_df = crawl_users(
        get_unfinished_requests(warehouse), source, landing, warehouse, max_steps=1
    )
    assert collect_sorted_rows(outcomes_df, "page_count", "stop_token") == [(2, "t2")]
    assert [page_source is source for page_source in crawled_sources] == [True]
