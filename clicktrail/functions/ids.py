"""Client ids and composite keys.

A client is one user on one device.  Its id is the decimal digits
``151591562``, then nine digits of user id, then the device id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading digits every well-formed client id starts with.
CLIENT_PREFIX = "151591562"
USER_DIGITS = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_ok(client_id: Column | str) -> Column:
    """True when the client id's decimal text starts with the client prefix."""
    return _col(client_id).cast("string").startswith(CLIENT_PREFIX)


def user_id_of(client_id: Column | str) -> Column:
    """User id: the nine characters after the prefix (fewer if the text is shorter)."""
    text = _col(client_id).cast("string")
    part = F.substring(text, len(CLIENT_PREFIX) + 1, USER_DIGITS)
    return F.when(prefix_ok(client_id) & (F.length(part) > 0), part.try_cast("bigint"))


def device_id_of(client_id: Column | str) -> Column:
    """Device id: the text after the user digits; null if empty, non-numeric or badly prefixed."""
    text = _col(client_id).cast("string")
    part = F.substring(text, len(CLIENT_PREFIX) + USER_DIGITS + 1, 1 << 20)
    return F.when(prefix_ok(client_id) & part.rlike(r"^\d+$"), part.try_cast("bigint"))


def decode_client_id(client_id: Column | str) -> dict[str, Column]:
    """Columns ``prefix_ok``, ``user_id`` and ``device_id`` decoded from one client id."""
    return {
        "prefix_ok": prefix_ok(client_id),
        "user_id": user_id_of(client_id),
        "device_id": device_id_of(client_id),
    }


def composite_key(*parts: Column | str) -> Column:
    """Join key parts with ``_``; a null part is written ``nan``, as the shop exports do."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit("nan")) for p in parts]
    return F.concat_ws("_", *texts)
