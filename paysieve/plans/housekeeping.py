"""Find obsolete warehouse folders that are no longer read. Deleting them is left to the caller."""

from paysieve.plans.behaviour import FEATURE_TABLE
from paysieve.plans.scoring import SCORES_TABLE
from paysieve.plans.star_loads import FACT_TABLE
from paysieve.sources.files import HadoopFileSystem
from paysieve.sources.tables import BATCH_COLUMN, COMMIT_MARKER, Table
from paysieve.sources.warehouse import Warehouse

_VERSIONED_TABLES = (FEATURE_TABLE, SCORES_TABLE)


def _is_keyed(table: Table) -> bool:
    fields = table.details(table.newest()).get("schema", {}).get("fields", [])
    return any(field["name"] == BATCH_COLUMN for field in fields)


def find_superseded_folders(warehouse: Warehouse) -> list[str]:
    """Return the paths of commits superseded by later ones.

    Excludes the dimensions of the current fact table, the latest commit of each feature and score version,
    and the batch commits of keyed tables, which track the batches already applied.
    """
    markers = HadoopFileSystem(warehouse.spark, warehouse.root).glob(
        f"{warehouse.root}/*/*/*/{COMMIT_MARKER}"
    )
    fact_commit = warehouse.table(FACT_TABLE).newest()
    folders = []
    for name in sorted({".".join(marker.split("/")[-4:-2]) for marker in markers}):
        table = warehouse.table(name)
        commits, retained = table.commits(), set(table.live())
        retained.update(
            commit
            for commit in commits
            if fact_commit and commit.tag == fact_commit.tag
        )
        if name in _VERSIONED_TABLES:
            retained.update({commit.tag: commit for commit in commits}.values())
        if _is_keyed(table):
            retained.update(commit for commit in commits if not commit.whole)
        folders += [commit.path for commit in commits if commit not in retained]
    return folders
