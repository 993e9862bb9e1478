"""Column expressions for the five address fields: house_no, street, postcode, city and country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from addressflow.schemas import ADDRESS_FIELDS

HOUSE_NUMBER = "[0-9]+[A-Z]?"


def address_key() -> Column:
    """Return a stable SHA-256 key of the address fields; nulls become '' to keep their position."""
    fields = ", ".join(f"coalesce({field}, '')" for field in ADDRESS_FIELDS)
    return expr(f"sha2(concat_ws('|', {fields}), 256)")


def with_address_key(addresses: DataFrame) -> DataFrame:
    """Add ``address_key`` as the first column of ``addresses``.

    The key is larger than its source fields, so add it after shuffles, not before.
    """
    return addresses.select(address_key().alias("address_key"), "*")


def key_digest() -> Column:
    """Decode ``address_key`` from hex to binary, halving its size; null if it is not a digest."""
    return expr(
        r"if(address_key RLIKE r'^[0-9a-f]{64}\z', unhex(address_key), NULL) AS digest"
    )


def formatted_address() -> Column:
    """Format ``house_no street, postcode city, country``, omitting a missing number or postcode."""
    return expr("""
        concat_ws(', ',
            concat_ws(' ', nullif(house_no, ''), street),
            concat_ws(' ', nullif(postcode, ''), city),
            country)""")
