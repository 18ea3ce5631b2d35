"""Channel arithmetic that returns null for undefined results instead of raising an error."""

from __future__ import annotations

import ast
import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when

from obscube.functions.columns import column

DEFAULT_EPSILON = 1e-12


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    Taking the value modulo infinity preserves finite numbers and turns the rest into NaN. Unlike a conditional
    expression, this evaluates the value only once.
    """
    return nanvl(value % math.inf, lit(None))


def clip_lower(value: Column, lower_bound: Column | float) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def safe_divide(
    numerator: Column, denominator: Column, epsilon: float = DEFAULT_EPSILON
) -> Column:
    """Divide two columns, returning null when the denominator is within ``epsilon`` of zero."""
    return numerator / when(F.abs(denominator) > epsilon, denominator)


def parse_formula(text: str, channels: Sequence[str] | None = None) -> ast.expr:
    """Parse and validate a formula such as ``(a - b) / c ** 2`` without a Spark session.

    Only channel names, numbers and ``+ - * / **`` are accepted. Names are checked against ``channels`` if given.
    ``F.expr`` is unsuitable for config files: it lacks ``**``, fails on division by zero and runs arbitrary SQL.
    """
    try:
        tree = ast.parse(text.strip(), mode="eval").body
    except SyntaxError as error:
        raise ValueError(f"{text!r} is not an arithmetic expression") from error
    for node in ast.walk(tree):
        match node:
            case ast.Name(name) if channels is not None and name not in channels:
                raise ValueError(
                    f"{text!r} uses the unknown channel {name!r}; known are {list(channels)}"
                )
            case (
                ast.Name()
                | ast.Constant(int() | float())
                | ast.UnaryOp(ast.UAdd() | ast.USub())
            ):
                pass
            case ast.BinOp(
                op=ast.Add() | ast.Sub() | ast.Mult() | ast.Div() | ast.Pow()
            ):
                pass
            case ast.expr():
                raise ValueError(
                    f"{text!r} is not plain arithmetic: {ast.unparse(node)!r} is not allowed"
                )
    return tree


def formula(
    text: str,
    channels: Sequence[str],
    epsilon: float = DEFAULT_EPSILON,
    resolver: Callable[[str], Column] = column,
) -> Column:
    """Compile a formula accepted by ``parse_formula`` to a Spark expression, looking up names with ``resolver``."""
    operations = {
        ast.Add: operator.add,
        ast.Sub: operator.sub,
        ast.Mult: operator.mul,
        ast.Div: lambda left, right: safe_divide(left, right, epsilon),
        ast.Pow: lambda left, right: finite_or_null(F.pow(left, right)),
    }

    def compile_node(node: ast.expr) -> Column:
        match node:
            case ast.BinOp(left, operation, right):
                return operations[type(operation)](
                    compile_node(left), compile_node(right)
                )
            case ast.UnaryOp(sign, operand):
                return (
                    -compile_node(operand)
                    if isinstance(sign, ast.USub)
                    else compile_node(operand)
                )
            case ast.Name(name):
                return resolver(name)
        return lit(float(node.value))

    return finite_or_null(compile_node(parse_formula(text, channels)))
