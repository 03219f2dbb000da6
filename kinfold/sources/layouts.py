"""Record layouts of the five legacy feeds."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from kinfold.functions.numbers import PRICE_TYPE
from kinfold.sources.charsets import (
    EBCDIC_8859_2,
    ISO_8859_1,
    ISO_8859_2,
    WINDOWS_1250,
    Charset,
)


@dataclass(frozen=True)
class Field:
    """One field of a record.

    Attributes:
        name: its column name.
        width: its length in a fixed-width record.
        data_type: ``string``, an integer type or a price.
        lenient: a malformed number becomes null instead of making the record bad.
    """

    name: str
    width: int = 0
    data_type: str = "string"
    lenient: bool = False

    @property
    def is_text(self) -> bool:
        """Whether the field is loaded as a string."""
        return self.data_type == "string"


@dataclass(frozen=True)
class Layout:
    """How a feed's records are framed, encoded and cut. The first field is the mandatory id.

    Attributes:
        feed: the archive table that holds its raw records.
        table: the stored table that holds rows of the same shape.
        file_prefix: what the names of its files, or of the folder that holds them, start with.
        charset: its encoding.
        fields: its fields in record order.
        separator: the character between fields; without one, fields are cut by width.
        record_length: bytes per record in files without line ends; without one, records are lines.
        line_end: what its sender puts after a line. Readers take any line end.
    """

    feed: str
    table: str
    file_prefix: str
    charset: Charset
    fields: tuple[Field, ...]
    separator: str | None = None
    record_length: int | None = None
    line_end: str = "\n"

    @property
    def columns(self) -> list[str]:
        """The field names in record order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The loaded rows' schema."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


# Field names, widths and charsets below are fixed by the systems that send the files.

RECORD_LENGTH = 307

A_CUSTOMERS = Layout(
    feed="a_customer_lines",
    table="a_customers",
    file_prefix="a-customers",
    charset=ISO_8859_2,
    fields=(
        Field("custid", 8, "bigint"),
        Field("fname", 20),
        Field("lname", 25),
        Field("street_address", 90),
        Field("district", 30),
        Field("voivodship", 20),
        Field("postcode", 5),
        Field("preferred", 1),
    ),
)

A_TRANSACTIONS = Layout(
    feed="a_transaction_lines",
    table="a_transactions",
    file_prefix="a-transactions",
    charset=ISO_8859_1,
    fields=(
        Field("transid", 9, "bigint"),
        Field("transtype", 3),
        Field("transdate", 6),
        Field("custid", 8, "bigint"),
        Field("prodid", 8),
        Field("quantity", 3, "int"),
        Field("price", 7, PRICE_TYPE),
        Field("discount", 3),
        Field("returnid", 9, "bigint", lenient=True),
        Field("reason", 30),
    ),
)

B_CUSTOMERS = Layout(
    feed="b_customer_lines",
    table="b_customers",
    file_prefix="b-customers",
    charset=WINDOWS_1250,
    separator="|",
    line_end="\r\n",
    fields=(
        Field("custid", data_type="bigint"),
        Field("fname"),
        Field("lname"),
        Field("street_address"),
        Field("district"),
        Field("voivodship"),
        Field("postcode"),
    ),
)

B_TRANSACTIONS = Layout(
    feed="b_transaction_lines",
    table="b_transactions",
    file_prefix="b-transactions",
    charset=ISO_8859_1,
    separator=",",
    line_end="\r\n",
    fields=(
        Field("transid", data_type="bigint"),
        Field("prodid"),
        Field("price", data_type=PRICE_TYPE),
        Field("quantity", data_type="int"),
        Field("transdate"),
        Field("custid", data_type="bigint"),
    ),
)

CUST_INFO = Layout(
    feed="cust_info_records",
    table="cust_info",
    file_prefix="cust-info",
    charset=EBCDIC_8859_2,
    record_length=RECORD_LENGTH,
    fields=(
        Field("id", 9, "bigint"),
        Field("fname", 42),
        Field("lname", 32),
        Field("street_address", 110),
        Field("district", 40),
        Field("voivodship", 50),
        Field("postcode", 5),
        Field("est_income", 8, "bigint"),
        Field("own_or_rent", 1),
        Field("info_date", 10),
    ),
)

CUSTOMER_FEEDS = (A_CUSTOMERS, B_CUSTOMERS, CUST_INFO)
LEDGER_FEEDS = (A_TRANSACTIONS, B_TRANSACTIONS)
FEEDS = (*CUSTOMER_FEEDS, *LEDGER_FEEDS)
FIXED_WIDTH_FEEDS = tuple(layout for layout in FEEDS if layout.separator is None)


def with_record_length(
    record_length: int, feeds: Iterable[Layout] = FEEDS
) -> list[Layout]:
    """The feeds, with income records of another length: more than the fields need if they end in a line break."""
    return [
        replace(layout, record_length=record_length) if layout.record_length else layout
        for layout in feeds
    ]
