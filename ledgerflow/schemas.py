"""Archive schemas of the five feeds.

Each archived table has a fixed field list. A field either has a default
(``""`` for strings, ``0`` for numbers) that stands in for an absent value, or
is required. Nothing in an archived table is nullable, which is why the batch
questions treat ``PRICE > 0`` and ``LASTUPDATE > 0`` as "present" tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    ddl: str                # Spark DDL type: string, int, bigint, double, array<string>
    has_default: bool = True

    @property
    def spark_type(self) -> T.DataType:
        return _TYPES[self.ddl]

    @property
    def default(self):
        if not self.has_default:
            return None
        return {"string": "", "int": 0, "bigint": 0, "double": 0.0}[self.ddl]


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _fields(spec: str, required: set[str] | None = None, all_required: bool = False) -> tuple[Field, ...]:
    out = []
    for part in spec.split(","):
        name, ddl = part.strip().split(" ", 1)
        needed = all_required or (required is not None and name in required)
        out.append(Field(name, ddl.strip(), has_default=not needed))
    return tuple(out)


# Exchange-rate ticks: 29 fields, every one with a default.
TICK_FIELDS = _fields(
    "TYPE string, MARKET string, FROMSYMBOL string, TOSYMBOL string, FLAGS int, PRICE double, "
    "LASTUPDATE bigint, MEDIAN double, LASTVOLUME double, LASTVOLUMETO double, LASTTRADEID string, "
    "VOLUMEDAY double, VOLUMEDAYTO double, VOLUME24HOUR double, VOLUME24HOURTO double, OPENDAY double, "
    "HIGHDAY double, LOWDAY double, OPEN24HOUR double, HIGH24HOUR double, LOW24HOUR double, "
    "LASTMARKET string, VOLUMEHOUR double, VOLUMEHOURTO double, OPENHOUR double, HIGHHOUR double, "
    "LOWHOUR double, TOPTIERVOLUME24HOUR double, TOPTIERVOLUME24HOURTO double")

# Ethereum blocks: 20 fields, none with a default.
ETH_BLOCK_FIELDS = _fields(
    "difficulty double, extraData string, gasLimit bigint, gasUsed bigint, hash string, "
    "logsBloom string, miner string, mixHash string, nonce string, number bigint, parentHash string, "
    "receiptsRoot string, sha3Uncles string, size bigint, stateRoot string, timestamp bigint, "
    "totalDifficulty double, transactions array<string>, transactionsRoot string, uncles array<string>",
    all_required=True)

# Bitcoin blocks: 18 fields, all defaulted except the transaction list.
BTC_BLOCK_FIELDS = _fields(
    "hash string, confirmations int, strippedsize bigint, size bigint, weight bigint, height bigint, "
    "version bigint, versionHex string, merkleroot string, tx array<string>, time bigint, "
    "mediantime bigint, nonce bigint, bits string, difficulty double, chainwork string, nTx int, "
    "previousblockhash string",
    required={"tx"})

# Community comments: 8 fields, all defaulted. ``parrent_id`` is the stored spelling.
COMMENT_FIELDS = _fields(
    "id string, author string, timestamp double, parrent_id string, replies bigint, score bigint, "
    "permalink string, body string")


def struct_of(fields: tuple[Field, ...]) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.spark_type, False) for f in fields])


TICK_SCHEMA = struct_of(TICK_FIELDS)
ETH_BLOCK_SCHEMA = struct_of(ETH_BLOCK_FIELDS)
BTC_BLOCK_SCHEMA = struct_of(BTC_BLOCK_FIELDS)
COMMENT_SCHEMA = struct_of(COMMENT_FIELDS)

# Message envelope of a keyed topic, as a broker source types it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Topic names of the feeds.
TICK_TOPIC = "exchange-rates"
ETH_BLOCK_TOPIC = "eth-block"
BTC_BLOCK_TOPIC = "btc-block"
COMMENT_TOPICS = ("subreddit-Bitcoin", "subreddit-ethereum")

# Which schema each archived topic is conformed to.
TOPIC_FIELDS = {
    TICK_TOPIC: TICK_FIELDS,
    ETH_BLOCK_TOPIC: ETH_BLOCK_FIELDS,
    BTC_BLOCK_TOPIC: BTC_BLOCK_FIELDS,
    "subreddit-Bitcoin": COMMENT_FIELDS,
    "subreddit-ethereum": COMMENT_FIELDS,
}

# Records per archive file of each topic, as the deployed archive jobs cap them.
MAX_RECORDS_PER_FILE = {
    BTC_BLOCK_TOPIC: 1,
    ETH_BLOCK_TOPIC: 20,
    TICK_TOPIC: 200,
    "subreddit-Bitcoin": 25,
    "subreddit-ethereum": 5,
}
