"""Tables replaced or extended in one commit, without deleting anything.

Each version is written once, in full, to its own new folder
``<table>/v=<n>_<tag>``; the commit is the creation of the empty marker file
``<table>/_commits/<n>.<tag>``, which either exists or does not.  Readers
see the newest committed version (``read``) or the union of all committed
versions (``read_all``, for tables that grow by one version per run or per
batch).  A write that fails leaves an uncommitted folder that
no reader ever sees, and a retry writes a new folder, so a job never has to
remove or overwrite files it did not create itself.  Committing a version
number that is already committed is a no-op, which makes replays safe, unless
the commit names other ``content``: then it replaces the version for readers.
Tags are ``<revision>-<content>-<random>``, and the highest revision counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that keep JSON Lines lossless: NULL fields written out, microsecond timestamps.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


WITHDRAWN = "withdrawn"


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.format = format
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    def _p(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{rel}")

    def _fs(self):
        return self._p("_commits").getFileSystem(self._conf)

    def _tags(self) -> dict[int, str]:
        """The tag that counts for each version: of the highest revision, and the
        smallest if two writers committed the same one."""
        fs = self._fs()
        commits = self._p("_commits")
        if not fs.exists(commits):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(commits):
            number, _, tag = status.getPath().getName().partition(".")
            if number.isdigit() and tag:
                v = int(number)
                found[v] = min(found.get(v, tag), tag, key=lambda t: (-int(t.split("-")[0]), t))
        return found

    def _markers(self) -> dict[int, str]:
        """Committed versions that are not withdrawn, and their folder tags."""
        return {v: tag for v, tag in self._tags().items() if tag.split("-")[1] != WITHDRAWN}

    def contents(self) -> dict[int, str]:
        """The content named by the commit of each version."""
        return {v: tag.split("-")[1] for v, tag in self._markers().items()}

    def _mark(self, version: int, tag: str) -> None:
        self._fs().create(self._p(f"_commits/{version}.{tag}"), False).close()

    def _next_tag(self, version: int, content: str) -> str:
        revision = int(self._tags().get(version, "0").split("-")[0]) + 1
        return f"{revision:08d}-{content}-{uuid.uuid4().hex}"

    def withdraw(self, version: int) -> None:
        """Hides a version from readers; its files stay."""
        if version in self._markers():
            self._mark(version, self._next_tag(version, WITHDRAWN))

    def versions(self) -> list[int]:
        return sorted(self._markers())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def folder(self, version: int) -> str:
        """The data folder of a committed version."""
        return f"{self.path}/v={version}_{self._markers()[version]}"

    def _reader(self, schema: T.StructType | None):
        reader = self.spark.read.option("basePath", self.path)
        if self.format == "json":
            reader = reader.options(**JSON_OPTIONS).option("mode", "FAILFAST")
        if schema is not None:
            reader = reader.schema(T.StructType(schema.fields + [T.StructField("v", T.StringType())]))
        return reader.format(self.format)

    def _load(self, folders: list[str], schema: T.StructType | None) -> DataFrame:
        df = self._reader(schema).load(folders)
        cols = schema.fieldNames() if schema is not None else [c for c in df.columns if c != "v"]
        return df.select(*cols)

    def read(self, schema: T.StructType | None = None, version: int | None = None) -> DataFrame:
        """The newest committed version (or the given one)."""
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self._load([self.folder(version)], schema)

    def read_all(self, schema: T.StructType, after: int | None = None) -> DataFrame:
        """All committed versions together, or those numbered above ``after``
        (empty with the schema when there are none)."""
        markers = self._markers()
        folders = [f"{self.path}/v={v}_{markers[v]}" for v in sorted(markers) if after is None or v > after]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self._load(folders, schema)

    def commit(self, df: DataFrame, partition_by=(), version: int | None = None, content: str = "") -> int:
        """Writes ``df`` as a new version and commits it; returns the version.

        With an explicit version that is already committed with the same
        content (a short word of letters and digits), nothing is written."""
        if version is None:
            version = max(self._tags(), default=0) + 1
        elif self.contents().get(version) == content:
            return version
        tag = self._next_tag(version, content)
        data = df.hint("rebalance", *partition_by) if partition_by else df
        writer = data.write.mode("errorifexists").format(self.format)
        if self.format == "json":
            writer = writer.options(**JSON_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.path}/v={version}_{tag}")
        self._mark(version, tag)
        return version

    def commit_each(self, df: DataFrame, key: str) -> list[int]:
        """Commits the rows of every value of a whole-number column as that version, replacing
        the version if there is one; returns the versions.

        All are written by one job, each to a folder of its own that becomes the version's."""
        staged = f"_staging/{uuid.uuid4().hex}"
        df.withColumn("_version", F.col(key)).hint("rebalance", "_version").write.mode("errorifexists").format(self.format).options(
            **(JSON_OPTIONS if self.format == "json" else {})).partitionBy("_version").save(f"{self.path}/{staged}")
        fs, done = self._fs(), []
        for status in fs.listStatus(self._p(staged)):
            name, _, value = status.getPath().getName().partition("=")
            if name == "_version":
                version = int(value)
                tag = self._next_tag(version, "")
                fs.rename(status.getPath(), self._p(f"v={version}_{tag}"))
                self._mark(version, tag)
                done.append(version)
        return sorted(done)

    def data_files(self, version: int | None = None) -> list[str]:
        """Names of the data files of a committed version."""
        version = self.current_version() if version is None else version
        hpath = self._jvm.org.apache.hadoop.fs.Path(self.folder(version))
        found = []
        it = self._fs().listFiles(hpath, True)
        while it.hasNext():
            name = it.next().getPath().getName()
            if not name.startswith(("_", ".")):
                found.append(name)
        return found



class LayerSnapshots(SnapshotTable):
    """Several tables that change together.

    Every version holds all layers, each in its own folder, and one marker
    commits them: whenever a job stops, readers find all layers old or all new."""

    def __init__(self, spark: SparkSession, path: str, json_layers=()):
        super().__init__(spark, path)
        self.json_layers = set(json_layers)

    def draft(self) -> LayerDraft:
        return LayerDraft(self)

    def read_layer(self, name: str, schema: T.StructType, version: int | None = None) -> DataFrame:
        """A layer of the newest committed version, or of the given one."""
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self._read(f"{self.folder(version)}/{name}", name, schema)

    def _read(self, folder: str, name: str, schema: T.StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if name in self.json_layers:
            return reader.options(**JSON_OPTIONS).option("mode", "FAILFAST").json(folder)
        return reader.parquet(folder).select(*schema.fieldNames())


class LayerDraft:
    """The next version of some layers, which nobody sees until it is published."""

    def __init__(self, layers: LayerSnapshots):
        self.layers = layers
        self.version = max(layers._tags(), default=0) + 1
        self.tag = layers._next_tag(self.version, "")
        self.folder = f"{layers.path}/v={self.version}_{self.tag}"

    def write(self, name: str, df: DataFrame, partition_by=()) -> DataFrame:
        """Writes a layer and returns it as read back from storage."""
        is_json = name in self.layers.json_layers
        data = df.hint("rebalance", *partition_by) if partition_by else df
        writer = data.write.mode("errorifexists").format("json" if is_json else "parquet")
        if is_json:
            writer = writer.options(**JSON_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.folder}/{name}")
        columns = [f for f in df.schema.fields if f.name not in partition_by] + [f for f in df.schema.fields if f.name in partition_by]
        return self.layers._read(f"{self.folder}/{name}", name, T.StructType([T.StructField(f.name, f.dataType) for f in columns]))

    def publish(self) -> int:
        self.layers._mark(self.version, self.tag)
        return self.version
