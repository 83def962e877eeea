"""List stored data that is safe to delete. The deletion itself is left to the operator."""

from pyspark.sql import SparkSession

from millwright.jobs.history import History
from millwright.sources.folders import Folder, StrPath
from millwright.sources.versions import RETAINED_VERSIONS, VersionStore


def list_superseded_versions(
    spark: SparkSession, table_dir: StrPath, keep: int = RETAINED_VERSIONS
) -> list[str]:
    """List table versions not needed by the latest ``keep``, or history files replaced by compaction.

    Model versions are never listed. Builds that archived their raw files are also excluded, because
    they hold the only record of those files.
    """
    store = VersionStore(spark, table_dir)
    published = store.published()
    retained = store.layers(keep)
    candidates = (
        Folder(spark, path)
        for version, path in published.items()
        if version not in retained
    )
    table_paths = [
        folder.path
        for folder in candidates
        if folder.holds("rows") and not folder.holds("consumed")
    ]
    return table_paths + History(spark, table_dir).superseded()
