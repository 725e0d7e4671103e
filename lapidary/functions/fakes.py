"""Consistent fake values for pseudonymization.

A fake depends only on its kind, a secret and the upper-cased original value
(null counts as the text 'NONE'): a keyed SHA-256 picks entries from word lists,
so equal inputs get equal fakes on every executor without any shared state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Invented given names used for fake first names and email local parts.
FAKE_FIRST_NAMES = [
    "Ada", "Basil", "Celia", "Dorian", "Edith", "Felix", "Greta", "Hugo", "Iris", "Jonas", "Kira", "Leon",
    "Mira", "Nils", "Opal", "Pavel", "Quill", "Rosa", "Silas", "Tess", "Ulla", "Vero", "Wren", "Yael",
]
#: Invented family names used for fake last names and email local parts.
FAKE_LAST_NAMES = [
    "Ashgrove", "Bellwether", "Coldbrook", "Dunmore", "Elderfield", "Foxhollow", "Greystone", "Hartwell",
    "Ivybridge", "Juniper", "Kestrel", "Larkspur", "Millbrook", "Northcote", "Oakhurst", "Pennywhistle",
    "Quarrystone", "Ravensworth", "Stonebridge", "Thornbury", "Underhill", "Valemont", "Whitlow", "Yarrowby",
]
#: Invented town names used for fake cities.
FAKE_CITIES = [
    "Amberford", "Briarwood", "Cinderhill", "Dovecote", "Eastmere", "Fernvale", "Glenmarsh", "Harrowgate",
    "Irongate", "Jasperton", "Kingsreach", "Lindenbrook", "Marblehead Falls", "Netherby", "Orchard Bay",
    "Pinecrest Hollow", "Quailridge", "Rosemead Park", "Silverlake Bend", "Tamarack",
]
#: Mail domain of fake email addresses (reserved for documentation use).
FAKE_MAIL_DOMAIN = "example.org"

MASK = "****"


def _digest(kind: str, value: Column, secret: str) -> Column:
    text = F.concat(F.lit(f"{kind}|{secret}|"), F.upper(F.coalesce(value.cast("string"), F.lit("NONE"))))
    return F.sha2(text, 256)


def _pick(words: list[str], digest: Column, offset: int) -> Column:
    idx = F.pmod(F.conv(F.substring(digest, offset, 8), 16, 10).cast("bigint"), F.lit(len(words))) + 1
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx.cast("int"))


def fake(kind: str, value: Column, secret: str) -> Column:
    """A consistent fake of the given kind: first_name, last_name, email, city or mask."""
    d = _digest(kind, value, secret)
    if kind == "first_name":
        return _pick(FAKE_FIRST_NAMES, d, 1)
    if kind == "last_name":
        return _pick(FAKE_LAST_NAMES, d, 1)
    if kind == "city":
        return _pick(FAKE_CITIES, d, 1)
    if kind == "email":
        local = F.concat_ws(".", F.lower(_pick(FAKE_FIRST_NAMES, d, 1)), F.lower(_pick(FAKE_LAST_NAMES, d, 9)))
        return F.concat(local, F.conv(F.substring(d, 17, 4), 16, 10), F.lit("@" + FAKE_MAIL_DOMAIN))
    if kind == "mask":
        return F.lit(MASK)
    raise ValueError(f"unknown fake kind {kind!r}")
