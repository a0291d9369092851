"""The decoders work in small steps, and each load reads its pages once."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pytest
from conftest import utc
from pyspark.sql import types as T

from marketlens.plans import positions, search, shelf_prices
from marketlens.sources.batches import ROWS_TOGETHER
from marketlens.sources.html_pages import decode_leaderboards, decode_offer_pages
from marketlens.sources.landed import read_table


def decoded_batches(decode, column: str, value, n_rows: int, **options) -> list[pa.RecordBatch]:
    """What a decoder's task yields for one batch of ``n_rows`` equal pages or files."""
    kind = T.BinaryType() if isinstance(value, bytes) else T.StringType()
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField(column, kind)])
    batch = pa.RecordBatch.from_pydict({"seq": list(range(n_rows)), column: [value] * n_rows})
    pages = SimpleNamespace(schema=schema, mapInArrow=lambda run, _: list(run(iter([batch]))))
    return decode(pages, column, **options)


def assert_small_and_whole(batches: list[pa.RecordBatch], n_rows: int, values_in_row: int) -> None:
    assert max(b.num_rows for b in batches) <= ROWS_TOGETHER
    assert [s for b in batches for s in b.column("seq").to_pylist()] == list(range(n_rows))
    assert all(len(r) == values_in_row for b in batches for r in b.column("rows").to_pylist())


def test_leaderboards_are_decoded_in_small_batches():
    page = "<table><tr class='lb-row lb-row-hover'><td>1</td></tr></table>"
    assert_small_and_whole(decoded_batches(decode_leaderboards, "html", page, 1000), 1000, 1)


OFFER_PAGE = """<table><tr data-e2e-row-offer-id="1"><td data-e2e="offer-id">A</td>
<td data-e2e="price-cell">100</td><td data-e2e="showcase-cell">90</td></tr></table>"""


@pytest.fixture
def pages_read(monkeypatch, tmp_path):
    """Makes a plan module's decoder note every page it is given; returns a function that counts them."""
    log = str(tmp_path / "pages")

    def watch(module, name: str):
        decode = getattr(module, name)

        def noted(pages, *args, **options):
            def note(batches):
                for batch in batches:
                    with open(log, "a") as lines:
                        lines.write("page\n" * batch.num_rows)
                    yield batch
            return decode(pages.mapInArrow(note, pages.schema), *args, **options)

        monkeypatch.setattr(module, name, noted)
        return lambda: len(open(log).readlines())
    return watch


def landed_pages(n: int, **fields) -> list[dict]:
    return [{"run_id": "r", "account_id": 1, "seq": k, "captured_at": utc("2026-06-01 10:00:00"), **fields}
            for k in range(n)]


def test_bad_offers_and_prices_come_from_one_reading(spark, land, pages_read, tmp_path):
    count = pages_read(shelf_prices, "decode_offer_pages")
    tables = land(offer_pages=landed_pages(5, page_no=1, html=OFFER_PAGE))
    stored = shelf_prices.run_shelf_prices_load(
        spark, tables, f"{tmp_path}/table", rejects_path=f"{tmp_path}/rejects",
        bad_offers_path=f"{tmp_path}/bad", on_error=shelf_prices.DROP_ROW)
    assert (stored, count()) == (1, 5)


def test_each_search_body_is_parsed_once(spark, land):
    responses = read_table(spark, land(search_responses=[]), "search_responses")
    plan = search.landed_items(responses)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parsejson") + plan.count("parse_json") == 1


def test_leaderboard_outputs_come_from_one_reading(spark, land, pages_read, tmp_path):
    count = pages_read(positions, "decode_leaderboards")
    positions.run_positions_load(spark, land(leaderboard_pages=landed_pages(5, leaf_id="a", html="<p>")),
                                 *[f"{tmp_path}/{k}" for k in range(4)])
    assert count() == 5


def test_all_shelf_price_outputs_come_from_one_reading(spark, land, pages_read, tmp_path):
    count = pages_read(shelf_prices, "decode_offer_pages")
    tables = land(offer_pages=landed_pages(5, page_no=1, html=OFFER_PAGE))
    assert shelf_prices.run_shelf_prices_load(spark, tables, *[f"{tmp_path}/{k}" for k in range(4)]) == 1
    assert count() == 5


def test_offers_are_decoded_in_small_batches():
    assert_small_and_whole(decoded_batches(decode_offer_pages, "html", OFFER_PAGE, 1000), 1000, 1)


def test_leaderboards_with_row_classes_of_their_own_are_decoded_in_small_batches():
    page = "<table><tr class='own-line'><td>1</td><td>2</td></tr><tr class='lb-row'><td>3</td></tr></table>"
    batches = decoded_batches(decode_leaderboards, "html", page, 1000, row_classes=("own-line",))
    assert_small_and_whole(batches, 1000, 1)
