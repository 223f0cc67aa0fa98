"""Envelope encryption for a text column, so groups of rows can be crypto-shredded without rewriting data files.

Each group is encrypted with a random data key. The key ring stores those keys, wrapped with a master key that only
the caller holds. To erase groups, the remaining groups' keys are rewrapped with a new master key. Once the caller
destroys the old one, every copy of the erased rows is unreadable, including those in superseded versions and backups.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tallyroll.errors import EncryptionKeyError
from tallyroll.functions.pseudonyms import make_salt_column
from tallyroll.functions.times import ISO_FORMAT
from tallyroll.storage import files
from tallyroll.storage.versions import VersionedFolder, replacing
from tallyroll.tasks import BATCH_BYTES

KEY_BYTES = 32
# Columns stored in place of the plaintext.
ENCRYPTED_SCHEMA = "key_id binary, sealed binary, text_bytes int"
# Compress before encrypting, because Parquet cannot compress ciphertext.
CODEC = "zstd"


def generate_master_key() -> str:
    return secrets.token_hex(KEY_BYTES)


class KeyRing:
    """A store of data keys for groups identified by the `group_schema` columns, with one version per master key.

    Neither data keys nor master keys appear in plaintext in files, query plans or event logs. Values pass through
    Python UDFs in both directions, so run actions that encrypt or decrypt many of them under `tasks.small_batches`.
    """

    def __init__(
        self, spark: SparkSession, root: str, group_schema: str, master_key: str | None
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)
        self.group = StructType.fromDDL(group_schema).names
        self._schema = f"{group_schema}, key_id binary, wrapped binary"
        self._master_key = master_key

    def exists(self) -> bool:
        return bool(self.versions.committed())

    def seal(self, rows: DataFrame, column: str, groups_df: DataFrame) -> DataFrame:
        """Encrypt `column` and null its plaintext, storing a new data key per group. `groups_df` must be distinct."""
        if not self.exists():
            self._commit(
                self.spark.read.schema(self._schema).parquet(), self._master_key
            )
        # Derive keys from a secret that is never stored, so they are identical across tasks and retries.
        group_json = F.to_json(F.struct(*self.group), {"timestampFormat": ISO_FORMAT})
        data_key = _digest(F.concat(make_salt_column(self.spark), group_json))

        def add_key_columns(df: DataFrame) -> DataFrame:
            return df.withColumn("data_key", data_key).withColumn(
                "key_id", _digest(F.col("data_key"))
            )

        wrapped_key = F.aes_encrypt(
            "data_key", self._cipher_key(self._master_key)
        ).alias("wrapped")
        add_key_columns(groups_df).select(
            *self.group, "key_id", wrapped_key
        ).write.parquet(self._current_path(), "append")
        plaintext = F.col(column).cast("binary")
        encrypted_columns = {
            "sealed": F.aes_encrypt(_compress(plaintext), "data_key"),
            "text_bytes": F.octet_length(plaintext),
        }
        return (
            add_key_columns(rows)
            .withColumns(encrypted_columns | {column: F.lit(None).cast("string")})
            .drop("data_key")
        )

    def unseal(self, rows: DataFrame, column: str) -> DataFrame:
        """Decrypt `column` in the encrypted rows. It stays null where the data key has been erased."""
        data_key = F.aes_decrypt("wrapped", self._cipher_key(self._master_key))
        plaintext = _decompress(F.aes_decrypt("sealed", data_key), "text_bytes").cast(
            "string"
        )
        decrypted_df = rows.join(
            self._keys(), [*self.group, "key_id"], "left"
        ).withColumn(column, F.coalesce(column, plaintext))
        return decrypted_df.select(
            rows.drop(*StructType.fromDDL(ENCRYPTED_SCHEMA).names).columns
        )

    def rotate(self, new_key: str, retained_groups_df: DataFrame) -> None:
        """Rotate the master key, keeping data keys only for `retained_groups_df`. This call is idempotent."""
        versions_with_key = set(self.versions.holding(_marker(new_key))).intersection(
            self.versions.committed()
        )
        if not versions_with_key:
            data_key = F.aes_decrypt("wrapped", self._cipher_key(self._master_key))
            retained_keys_df = self._keys().join(
                retained_groups_df, self.group, "left_semi"
            )
            self._commit(
                retained_keys_df.withColumn(
                    "wrapped", F.aes_encrypt(data_key, self._cipher_key(new_key))
                ),
                new_key,
            )
        elif (
            not self._keys(new_key)
            .join(retained_groups_df, self.group, "left_anti")
            .isEmpty()
        ):
            raise EncryptionKeyError(
                f"nothing can be erased from {self.versions.root} under a key that it has had before"
            )
        self._master_key = new_key

    def _commit(self, keys_df: DataFrame, master_key: str) -> None:
        marker = _marker(master_key)
        with replacing(self.spark, self.versions.root) as version_path:
            files.create_marker(self.spark, f"{version_path}/{marker}")
            keys_df.write.parquet(f"{version_path}/keys")

    def _current_path(self, master_key: str | None = None) -> str:
        version_path = self.versions.current()
        if not files.exists(
            self.spark, f"{version_path}/{_marker(master_key or self._master_key)}"
        ):
            raise EncryptionKeyError(
                f"this is not the current key of {self.versions.root}"
            )
        return f"{version_path}/keys"

    def _keys(self, master_key: str | None = None) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            self._current_path(master_key)
        )

    def _cipher_key(self, master_key: str) -> Column:
        return _digest(make_salt_column(self.spark, master_key))


def _marker(master_key: str | None) -> str:
    """Return a marker file name that identifies a master key without revealing it."""
    if len(master_key or "") < KEY_BYTES:
        raise EncryptionKeyError(
            f"sealed data needs a key of at least {KEY_BYTES} random characters"
        )
    return "_KEY_" + hashlib.sha256(f"marker:{master_key}".encode()).hexdigest()[:32]


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


@F.arrow_udf(BinaryType())
def _compress(texts: pa.Array) -> pa.Array:
    compressed = (
        pa.compress(text.as_buffer(), CODEC, asbytes=True) if text.is_valid else None
        for text in texts
    )
    return pa.array(compressed, pa.binary())


@F.arrow_udf(BinaryType())
def _decompress(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Decompress values, flushing the output at `BATCH_BYTES` because a small batch can expand to any size."""
    for compressed, sizes in batches:
        texts, buffered_bytes = [], 0
        for value, size in zip(compressed, sizes.to_pylist()):
            texts.append(
                pa.decompress(value.as_buffer(), size, CODEC, asbytes=True)
                if value.is_valid
                else None
            )
            buffered_bytes += size if value.is_valid else 0
            if buffered_bytes >= BATCH_BYTES:
                yield pa.array(texts, pa.binary())
                texts, buffered_bytes = [], 0
        if texts:
            yield pa.array(texts, pa.binary())
