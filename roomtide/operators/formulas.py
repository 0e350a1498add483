"""User-defined metrics, written as arithmetic formulas over each room's hourly aggregates."""

import ast
import operator
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions import stats
from roomtide.functions.columns import is_finite
from roomtide.functions.times import trunc_hour
from roomtide.model import KINDS, Kinds
from roomtide.operators.locations import group_by_room_hour
from roomtide.operators.selection import plausible
from roomtide.operators.trends import summarise
from roomtide.schemas import SERIES_KEY

_SUMMARY_COLUMNS = ("cents_sum", "reading_count", "min_value", "max_value")
_OPERATIONS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: F.try_divide,
    ast.Pow: F.pow,
}


def hourly_room_metrics(
    readings: DataFrame, sensors: DataFrame, kinds: Kinds = KINDS
) -> DataFrame:
    """Compute formula inputs such as ``temp_max`` and ``motion_rate`` per ``location`` and ``hour``; null if absent."""
    agg_exprs = {}
    for kind in kinds:
        kind_cols = {
            name: F.when(F.col("sensor_type") == kind.name, F.col(name))
            for name in _SUMMARY_COLUMNS
        }
        mean = stats.mean(
            F.sum(kind_cols["cents_sum"]), F.sum(kind_cols["reading_count"])
        )
        numeric_aggs = {
            "min": F.min(kind_cols["min_value"]),
            "max": F.max(kind_cols["max_value"]),
            "avg": mean,
        }
        for name, expr in (
            numeric_aggs if kind.numeric else {"rate": mean * 100}
        ).items():
            agg_exprs[f"{kind.metric_prefix}_{name}"] = expr.cast("double")
    hourly = summarise(
        plausible(readings, kinds), *SERIES_KEY, trunc_hour().alias("hour")
    )
    return group_by_room_hour(hourly, sensors).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def parse_formula(formula: str, input_cols: Collection[str]) -> Column:
    """Parse a formula into a column expression. Division by zero yields null.

    Raises ``ValueError`` for anything other than arithmetic on numbers and ``input_cols``.
    """

    def to_column(node: ast.expr) -> Column:
        match node:
            case ast.Constant(int() | float() as number):
                return F.lit(float(number))
            case ast.Name(name) if name in input_cols:
                return F.col(name)
            case ast.Name(name):
                raise ValueError(f"unknown input {name}")
            case ast.UnaryOp(ast.USub() | ast.UAdd() as sign, operand):
                return (
                    -to_column(operand)
                    if isinstance(sign, ast.USub)
                    else to_column(operand)
                )
            case ast.BinOp(left, operation, right) if type(operation) in _OPERATIONS:
                return _OPERATIONS[type(operation)](to_column(left), to_column(right))
        raise ValueError(f"not arithmetic: {ast.unparse(node)}")

    try:
        return to_column(ast.parse(formula.strip(), mode="eval").body)
    except (SyntaxError, OverflowError) as error:
        raise ValueError(f"not arithmetic: {formula.strip()}") from error


def evaluate(room_metrics: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Evaluate ``metrics`` into one row per room, hour and metric, dropping missing inputs and non-finite results."""
    metric_map = F.create_map(
        *[expr for name, metric in metrics.items() for expr in (F.lit(name), metric)]
    )
    exploded = room_metrics.select(
        "location",
        "hour",
        F.explode(metric_map.cast("map<string,double>")).alias("metric_name", "value"),
    )
    return exploded.filter(is_finite("value")).withColumn(
        "value", stats.snap_to_zero(F.col("value"))
    )
