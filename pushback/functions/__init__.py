"""Column expressions that use only built-in Spark functions.

Throughout the library, longer expressions are written as SQL strings. They read like the underlying formula and
need a single JVM call, whereas the Column API needs several per operator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection. Spark can't
    push a filter below the generator whose output it references, while other filters are still pushed down.
    """
    return F.explode(F.array(expr))
