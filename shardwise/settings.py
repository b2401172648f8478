"""String-valued job settings that use MapReduce configuration keys."""

import re
from collections.abc import Iterator, Mapping

# Configuration keys interpreted by the library.
INPUT_DIR = "mapred.input.dir"
OUTPUT_DIR = "mapred.output.dir"
REDUCE_TASKS = "mapred.reduce.tasks"
SORT_DISABLE = "mapred.sort.disable"
SEPARATOR = "mapred.textoutputformat.separator"
COMPRESS = "mapred.output.compress"
COMPRESSION_CODEC = "mapred.output.compression.codec"
QUARANTINE_DIR = "mapred.skip.out.dir"

DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"
GZIP_CODEC = "org.apache.hadoop.io.compress.GzipCodec"

# Short aliases for codec class names.
_CODECS = {
    "deflate": DEFAULT_CODEC,
    "gzip": GZIP_CODEC,
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
}
_MAX_PARTITIONS = (1 << 31) - 1


class JobRefused(ValueError):
    """Raised when a job fails validation before reading or writing any data."""


class Settings(Mapping[str, str]):
    """Read-only settings. Null and empty values are treated as unset."""

    def __init__(self, values: Mapping[str, str | None] | None = None):
        self._values = {name: value for name, value in (values or {}).items() if value}

    def __getitem__(self, name: str) -> str:
        return self._values[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._values)

    def __len__(self) -> int:
        return len(self._values)

    def __repr__(self) -> str:
        return f"Settings({self._values!r})"

    @property
    def inputs(self) -> list[str]:
        """The comma-separated input paths, exactly as listed."""
        return self._required(INPUT_DIR).split(",")

    @property
    def output(self) -> str:
        """The output directory."""
        return self._required(OUTPUT_DIR)

    @property
    def shards(self) -> int | None:
        """The number of output shards, if set."""
        return self.shards_up_to(_MAX_PARTITIONS)

    def shards_up_to(self, limit: int) -> int | None:
        """Return the shard count, if set. Raise ``JobRefused`` unless it is from 1 to ``limit``."""
        value = self.get(REDUCE_TASKS)
        if value is None:
            return None
        match = re.fullmatch("0*([1-9][0-9]{0,9})", value)
        if match is None or int(match[1]) > limit:
            raise JobRefused(
                f"{REDUCE_TASKS} must be a number from 1 to {limit}, not {value!r}"
            )
        return int(match[1])

    @property
    def sorts_keys(self) -> bool:
        """Whether keys are sorted within each shard. Only the exact string 'true' disables this."""
        return self.get(SORT_DISABLE) != "true"

    @property
    def codec(self) -> str | None:
        """The class name of the output compression codec, if compression is enabled."""
        if self.get(COMPRESS) != "true":
            return None
        name = self.get(COMPRESSION_CODEC, DEFAULT_CODEC)
        return _CODECS.get(name, name)

    def _required(self, name: str) -> str:
        if name not in self:
            raise JobRefused(f"{name} is not set")
        return self[name]


NO_SETTINGS = Settings()
