"""Definitions of the ten webshop tables: schemas, document templates and foreign keys.

All table-specific configuration lives here, so the same jobs can process every table.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

from rowlore.functions.text import extract_placeholders

DATABASE_SCHEMA = "webshop"
TOPIC_PREFIX = "kafka_postgres_"
TOPIC_PARTITIONS = 3
MONEY = "decimal(19,2)"

# The values of the database's two enum types, in their declared order.
GENDERS = ("male", "female", "unisex")
CATEGORIES = (
    "Apparel",
    "Footwear",
    "Sportswear",
    "Traditional",
    "Formal Wear",
    "Accessories",
    "Watches & Jewelry",
    "Luggage",
    "Cosmetics",
)


@dataclass(frozen=True, eq=False)
class ShopTable:
    """Definition of a CDC source table.

    Attributes:
        ddl: Schema as a DDL string. The primary key is always ``id``.
        id_prefix: Prefix added to a row id to form a document id that is unique across tables.
        entity: Payload key that stores the rendered sentence.
        sentence: Template used to render a row as a document.
        first_point_id: The table's starting point id in collections that use integer ids.
        load_limit: Maximum number of messages a bounded load reads from the table's topic.
        foreign_keys: Mapping of foreign key column to referenced table.
        exported: Whether the snapshot is a separate input table. If not, it is part of the change log.
        renamed: Mapping of column name to row image field name, where the two differ.
    """

    name: str
    ddl: str
    id_prefix: str
    entity: str
    sentence: str
    first_point_id: int
    load_limit: int
    foreign_keys: dict[str, str] = field(default_factory=dict)
    exported: bool = True
    renamed: dict[str, str] = field(default_factory=dict)

    @property
    def source(self) -> str:
        """The schema-qualified table name used in the change log."""
        return f"{DATABASE_SCHEMA}.{self.name}"

    @property
    def number(self) -> int:
        """The table's index in ``TABLES``."""
        return list(TABLES_BY_NAME).index(self.name)

    @property
    def export_name(self) -> str:
        """The name of the input table that contains the exported snapshot."""
        return f"shop_{self.name}"

    @property
    def columns(self) -> dict[str, str]:
        """A mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def printed(self) -> list[str]:
        """The columns referenced by the sentence template."""
        return extract_placeholders(self.sentence)

    def topic(self, prefix: str = TOPIC_PREFIX) -> str:
        return f"{prefix}.{self.source}"

    def image_field(self, column: str) -> str:
        """Return the column's field name in the row image, a wide struct with the columns of all tables."""
        return self.renamed.get(column, column)


# Id prefixes, entities, templates and starting point ids match the data in existing collections.
ADDRESS = ShopTable(
    name="address",
    ddl="id bigint, customerid bigint, firstname string, lastname string, address1 string, city string, zip string",
    id_prefix="address_id",
    entity="address",
    sentence="Address #{id} belongs to user #{customerid}. The address is {address1} in the city of {city}.",
    first_point_id=1,
    load_limit=1000,
    foreign_keys={"customerid": "customer"},
)
ARTICLES = ShopTable(
    name="articles",
    ddl=(
        "id bigint, productid bigint, ean string, colorid bigint, size bigint, description string, "
        f"originalprice {MONEY}, reducedprice {MONEY}, taxrate decimal(4,1), discountinpercent int, "
        "currentlyactive boolean"
    ),
    id_prefix="article_id",
    entity="articles",
    sentence=(
        "Article #{id} belongs to product #{productid} and has the color ID #{colorid}. "
        "The size is {size} and the description is '{description}'. "
        "The original price is {originalprice} and the reduced price is {reducedprice}. "
        "The article has a tax rate of {taxrate}% and a discount percentage of {discountinpercent}%."
    ),
    first_point_id=2000,
    load_limit=17730,
    foreign_keys={"productid": "products", "colorid": "colors", "size": "sizes"},
)
COLORS = ShopTable(
    name="colors",
    ddl="id bigint, name string, rgb string",
    id_prefix="color_id",
    entity="color",
    sentence="Color #{id} is named '{name}' and has an RGB code of {rgb}.",
    first_point_id=20000,
    load_limit=143,
    exported=False,
)
CUSTOMER = ShopTable(
    name="customer",
    ddl=(
        "id bigint, firstname string, lastname string, gender string, email string, dateofbirth date, "
        "currentaddressid bigint"
    ),
    id_prefix="customer_id",
    entity="customer",
    sentence=(
        "Customer #{id} is {firstname} {lastname}, born on {dateofbirth}. "
        "They are {gender} and can be contacted via email at {email}. "
        "They reside at the address with ID #{currentaddressid}."
    ),
    first_point_id=21000,
    load_limit=1000,
    foreign_keys={"currentaddressid": "address"},
)
LABELS = ShopTable(
    name="labels",
    ddl="id bigint, name string, slugname string",
    id_prefix="label_id",
    entity="label",
    sentence="Label #{id}, named '{name}', has the slug '{slugname}'.",
    first_point_id=23000,
    load_limit=1170,
    exported=False,
)
ORDER = ShopTable(
    name="order",
    ddl=(
        "id bigint, customer bigint, ordertimestamp timestamp, shippingaddressid bigint, "
        f"total {MONEY}, shippingcost {MONEY}"
    ),
    id_prefix="order_id",
    entity="order",
    sentence=(
        "Order #{id} was placed by customer #{customer}. The shipping address ID is #{shippingaddressid}. "
        "The total order value is {total}, including a shipping cost of {shippingcost}."
    ),
    first_point_id=35000,
    load_limit=2000,
    foreign_keys={"customer": "customer", "shippingaddressid": "address"},
)
ORDER_POSITIONS = ShopTable(
    name="order_positions",
    ddl=f"id bigint, orderid bigint, articleid bigint, amount int, price {MONEY}",
    id_prefix="order_position_id",
    entity="order_positions",
    sentence=(
        "Order position #{id} belongs to order #{orderid}. "
        "It includes article #{articleid} with a quantity of {amount} at a price of {price} each."
    ),
    first_point_id=25000,
    load_limit=5985,
    foreign_keys={"orderid": "order", "articleid": "articles"},
)
PRODUCTS = ShopTable(
    name="products",
    ddl="id bigint, name string, labelid bigint, category string, gender string, currentlyactive boolean",
    id_prefix="product_id",
    entity="products",
    sentence=(
        "Product #{id} is named '{name}'. "
        "It belongs to label #{labelid} and falls under the category '{category}'. "
        "The product is designed for {gender}."
    ),
    first_point_id=38000,
    load_limit=1000,
    foreign_keys={"labelid": "labels"},
)
SIZES = ShopTable(
    name="sizes",
    ddl="id bigint, gender string, category string, size string, size_us string, size_uk string, size_eu string",
    id_prefix="size_id",
    entity="sizes",
    sentence=(
        "Size #{id} is associated with gender '{gender}' and falls under the category '{category}'. "
        "The size is #{size}. "
        "For reference, the US size is '{size_us}', the UK size is {size_uk}, and the EU size is {size_eu}."
    ),
    first_point_id=40000,
    load_limit=15,
    exported=False,
    renamed={"size": "size_name"},
)
STOCK = ShopTable(
    name="stock",
    ddl="id bigint, articleid bigint, count int",
    id_prefix="stock_id",
    entity="stock",
    sentence="Stock #{id} is associated with article #{articleid}. It has a total count of {count}.",
    first_point_id=42000,
    load_limit=17730,
    foreign_keys={"articleid": "articles"},
    exported=False,
)

TABLES = (
    ADDRESS,
    ARTICLES,
    COLORS,
    CUSTOMER,
    LABELS,
    ORDER,
    ORDER_POSITIONS,
    PRODUCTS,
    SIZES,
    STOCK,
)
EXPORTED_TABLES = tuple(table for table in TABLES if table.exported)
TABLES_BY_NAME = {table.name: table for table in TABLES}
ALL_TABLES = ", ".join(table.source for table in TABLES)


def parse_table_list(table_list: str) -> list[ShopTable]:
    """The tables of a comma-separated list such as ``"webshop.order, webshop.stock,"``."""
    by_source = {table.source: table for table in TABLES}
    names = dict.fromkeys(
        name.strip() for name in table_list.split(",") if name.strip()
    )
    unknown = [name for name in names if name not in by_source]
    if unknown or not names:
        raise ValueError(f"Can't capture {table_list!r}. The tables are: {ALL_TABLES}.")
    return [by_source[name] for name in names]


def image_fields(tables: Iterable[ShopTable] = TABLES) -> dict[str, str]:
    """Return the row image field names and data types for the given tables."""
    return {
        table.image_field(column): dtype
        for table in tables
        for column, dtype in table.columns.items()
    }
