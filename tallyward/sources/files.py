"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A directory that need not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._at(pattern)) or []
        )

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of the paths that match a glob pattern."""
        return [path.rsplit("/", 1)[1] for path in self.find(pattern)]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        stream = self._system.create(self._at(f"{name}.partial"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{name}.partial", name)

    def create(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        self._system.mkdirs(self._at(new_name).getParent())
        if not self._system.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")
