"""Test daily pipeline retries and the catalog built from its messages, using synthetic pages."""

from datetime import date

import pytest

from phoneshelf.plans import crawl, messages
from tests.support import (
    append_rows,
    timestamp_at,
    make_message,
    make_payload,
    collect_rows,
)


def add_crawl_day(data_dir, day, colours_by_product):
    """Append one day of catalog and product pages; ``None`` colours simulate a failed fetch."""

    def render_page(colours):
        option = '<div class="attribute-item color-item" data-title="{}"></div>'
        return '<h1 class="title">Acme One</h1>' + "".join(map(option.format, colours))

    urls = {name: f"https://shop.example/{name}" for name in colours_by_product}
    tiles = (
        f'<div class="product-item-info"><a href="{url}">x</a></div>'
        for url in urls.values()
    )
    base_row = {"fetched_at": timestamp_at(24 * day)}
    fetches = [
        base_row
        | {
            "fetch_id": 10 * day + n,
            "url": urls[name],
            "html": colours and render_page(colours),
        }
        for n, (name, colours) in enumerate(colours_by_product.items())
    ]
    append_rows(
        data_dir,
        "catalog_pages",
        [base_row | {"snapshot_id": day, "html": "".join(tiles)}],
    )
    append_rows(data_dir, "product_pages", fetches)
    return append_rows(data_dir, "option_views", [])


def test_catalog_updates_are_idempotent_and_order_independent(spark, tmp_path):
    for day_offset, products in enumerate(
        [{"a": "xyz", "b": "x"}, {"a": "xy", "b": None}, {"a": "q"}]
    ):
        input_dir = add_crawl_day(tmp_path, day_offset, products)
    out_dir = append_rows(
        tmp_path / "out",
        "phone_messages",
        [make_message(5, make_payload(), key=b"foreign")],
    )
    for day in (3, 1, 3, 2, 9):
        catalog_df = crawl.daily_crawl_to_catalog(
            spark, input_dir, out_dir, f"2025-06-0{day}"
        )
    result_df = catalog_df.select(
        "fetch_id", "crawl_day", "mau_sac", "first_day", "days_seen"
    )
    first_day = date(2025, 6, 1)
    last_day = date(2025, 6, 3)
    assert sorted(collect_rows(result_df)) == [
        (1, first_day, "x", first_day, 1),
        (20, last_day, "q", first_day, 3),
    ]
    assert messages.clean_listings(spark, out_dir).filter("msg_offset = 5").count() == 1
