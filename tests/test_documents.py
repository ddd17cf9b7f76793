"""Tests for document rendering against handwritten sentences. All people and addresses are fictional."""

from datetime import date
from decimal import Decimal

import pytest

from rowlore import shop
from rowlore.functions.text import payload_json
from rowlore.operators import documents
from rowlore.plans import corpus
from rowlore.sources.literals import create_literal_df
from tests.builders import change
from tests.support import collect_sorted_tuples

CUSTOMER_ROW = (7, "Zoë", "O'Neil", "female", None, date(1957, 9, 24), 2**40)

EXAMPLES = [
    (
        shop.ADDRESS,
        (1, 7, "Zoë", "O'Neil", " 12 Elm\nRoad ", "", "007"),
        (
            "address_id: 1",
            "address",
            "Address #1 belongs to user #7. The address is  12 Elm\nRoad  in the city of .",
        ),
    ),
    (
        shop.ARTICLES,
        (
            2,
            3,
            "40",
            4,
            5,
            "it's {id}",
            Decimal("10000000.00"),
            None,
            Decimal("19.0"),
            None,
            True,
        ),
        (
            "article_id: 2",
            "articles",
            "Article #2 belongs to product #3 and has the color ID #4. The size is 5 and the description is "
            "'it's {id}'. The original price is 10000000.00 and the reduced price is None. The article has a tax "
            "rate of 19.0% and a discount percentage of None%.",
        ),
    ),
    (
        shop.COLORS,
        (3, "TEAL", "#008080"),
        (
            "color_id: 3",
            "color",
            "Color #3 is named 'TEAL' and has an RGB code of #008080.",
        ),
    ),
    (
        shop.CUSTOMER,
        CUSTOMER_ROW,
        (
            "customer_id: 7",
            "customer",
            "Customer #7 is Zoë O'Neil, born on 1957-09-24. They are female and can be contacted via email at None. "
            "They reside at the address with ID #1099511627776.",
        ),
    ),
    (
        shop.LABELS,
        (4, "100% {x}", "%s"),
        ("label_id: 4", "label", "Label #4, named '100% {x}', has the slug '%s'."),
    ),
    (
        shop.ORDER,
        (5, 7, None, 1, Decimal("0.00"), Decimal("3.90")),
        (
            "order_id: 5",
            "order",
            "Order #5 was placed by customer #7. The shipping address ID is #1. The total order value is 0.00, "
            "including a shipping cost of 3.90.",
        ),
    ),
    (
        shop.ORDER_POSITIONS,
        (6, 5, 2, -1, Decimal("9.50")),
        (
            "order_position_id: 6",
            "order_positions",
            "Order position #6 belongs to order #5. It includes article #2 with a quantity of -1 at a price of "
            "9.50 each.",
        ),
    ),
    (
        shop.PRODUCTS,
        (3, "Cap", 4, "Watches & Jewelry", None, False),
        (
            "product_id: 3",
            "products",
            "Product #3 is named 'Cap'. It belongs to label #4 and falls under the category 'Watches & Jewelry'. "
            "The product is designed for None.",
        ),
    ),
    (
        shop.SIZES,
        (5, "male", "Apparel", "XL", "[3,6)", "empty", "[47,)"),
        (
            "size_id: 5",
            "sizes",
            "Size #5 is associated with gender 'male' and falls under the category 'Apparel'. The size is #XL. "
            "For reference, the US size is '[3,6)', the UK size is empty, and the EU size is [47,).",
        ),
    ),
    (
        shop.STOCK,
        (1, 64, None),
        (
            "stock_id: 1",
            "stock",
            "Stock #1 is associated with article #64. It has a total count of None.",
        ),
    ),
]


@pytest.mark.parametrize(
    ("table", "row", "document"), EXAMPLES, ids=[table.name for table, _, _ in EXAMPLES]
)
def test_render_converts_row_to_sentence(spark, table, row, document):
    assert collect_sorted_tuples(
        documents.render(create_literal_df(spark, [row], table.ddl), table)
    ) == [document]


def test_render_supports_custom_null_and_date_formats(spark):
    df = create_literal_df(spark, [CUSTOMER_ROW], shop.CUSTOMER.ddl)
    sentence = (
        documents.render(df, shop.CUSTOMER, null_text="unknown", dates_as_days=True)
        .first()
        .sentence
    )
    assert "born on -4482." in sentence and "email at unknown." in sentence


def test_payload_json_escapes_only_required_characters(spark):
    df = create_literal_df(
        spark,
        [("a", 'é "q" \\ \n\x1f/'), (None, None)],
        "entity string, sentence string",
    )
    assert collect_sorted_tuples(df.select(payload_json())) == [
        ('{"None":null}',),
        ('{"a":"é \\"q\\" \\\\ \\n\\u001F/"}',),
    ]


def test_change_log_table_uses_latest_snapshot_read_and_ignores_updates(spark, data):
    change_log = [
        change(2, shop.COLORS, "r", {"id": 1, "name": "second"}),
        change(1, shop.COLORS, "r", {"id": 1, "name": "first"}),
        change(3, shop.COLORS, "u", {"id": 1, "name": "changed"}),
    ]
    (document,) = corpus.render_colors(
        spark, data.add("change_log", change_log).path
    ).collect()
    assert "'second'" in document.sentence


def test_reference_closure_traverses_long_customer_address_cycle(spark, data):
    num_customers = 20
    data.add(
        "shop_customer",
        [{"id": i, "currentaddressid": i} for i in range(num_customers)],
    )
    data.add(
        "shop_address",
        [
            {"id": i, "customerid": (i + 1) % num_customers}
            for i in range(num_customers)
        ],
    )
    cycle = [
        f"{entity}_id: {i}"
        for i in range(num_customers)
        for entity in ("customer", "address")
    ]
    expected = [
        (cycle[i], cycle[(i + hops) % len(cycle)], hops)
        for i in range(len(cycle))
        for hops in range(1, len(cycle))
    ]
    assert collect_sorted_tuples(
        corpus.reference_closure(spark, data.with_other_tables_empty().path)
    ) == sorted(expected)


def test_parse_table_list_allows_spaces_and_trailing_comma():
    assert shop.parse_table_list(" webshop.order ,webshop.stock, ") == [
        shop.ORDER,
        shop.STOCK,
    ]


@pytest.mark.parametrize("table_list", ["", "order", "webshop.Order"])
def test_parse_table_list_rejects_unknown_table(table_list):
    with pytest.raises(ValueError):
        shop.parse_table_list(table_list)
