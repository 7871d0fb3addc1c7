"""Financial measures that are imputed when missing from the feed, or always derived.

All arithmetic is exact. Computed amounts are rounded half to even to cents before they are reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardmart.functions.sql import derive_columns
from cardmart.rules import DEFAULT_RULES, Rules
from cardmart.schema import EXACT_DECIMAL, NARROWED_COLUMNS, TRANSACTION_TYPES

# The parsed feed columns from which the measures are derived.
MEASURE_INPUTS = (
    "monto_transaccion",
    "interes_generado",
    "descuento_aplicado",
    "impuesto",
    "cuotas",
    "saldo_anterior",
    "saldo_posterior",
    "puntos_generados",
    "cashback",
)
ALWAYS_COMPUTED = ("monto_total", "pago_minimo")

_ZERO_BY_DEFAULT = (
    "interes_generado",
    "descuento_aplicado",
    "cashback",
    "saldo_anterior",
)
_NET_AMOUNT = "(coalesce(monto_transaccion, 0) + coalesce(interes_generado, 0) - coalesce(descuento_aplicado, 0))"


def _cast_exact(expr: str) -> str:
    return f"try_cast({expr} AS {EXACT_DECIMAL})"


def _tax_expr(rules: Rules) -> str:
    return f"bround({_NET_AMOUNT} * {rules.tax_rate}BD, 2)"


def _charge_expr(rules: Rules) -> str:
    return f"({_NET_AMOUNT} + coalesce(impuesto, {_tax_expr(rules)}) - coalesce(cashback, 0))"


def build_imputation_exprs(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return SQL expressions that impute a missing tax, closing balance or points value.

    The closing balance is derived from the row's own opening balance and uses the supplied tax if present.
    Points are rounded down, so a refund deducts points.
    """
    return {
        "impuesto": _tax_expr(rules),
        "saldo_posterior": f"bround(coalesce(saldo_anterior, 0) + {_charge_expr(rules)}, 2)",
        "puntos_generados": f"floor(coalesce(monto_transaccion, 0) * {rules.points_rate}BD)",
    }


def build_measure_exprs(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return a SQL expression for each imputed or derived measure, based on the parsed numeric columns.

    Interest, discount, cash back and opening balance default to 0, and instalments default to 1.
    Only nulls are imputed: a supplied value is kept even if it is inconsistent with the rest of its row.
    """
    imputed_exprs = {
        column: f"coalesce({column}, {formula})"
        for column, formula in build_imputation_exprs(rules).items()
    }
    minimum_payment = f"greatest({rules.minimum_payment_floor}BD, {imputed_exprs['saldo_posterior']} * {rules.minimum_payment_rate}BD)"
    return {
        **{column: f"coalesce({column}, 0)" for column in _ZERO_BY_DEFAULT},
        **{column: _cast_exact(expr) for column, expr in imputed_exprs.items()},
        "cuotas": "bround(coalesce(cuotas, 1))",
        "monto_total": _cast_exact(f"bround({_charge_expr(rules)}, 2)"),
        "pago_minimo": _cast_exact(f"bround({minimum_payment}, 2)"),
    }


def derive_measures(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impute missing measures and add ``monto_total`` and ``pago_minimo``. Numeric columns must be parsed."""
    return derive_columns(df, **build_measure_exprs(rules))


def cast_to_stored_type(column: str) -> str:
    """Return a SQL expression that casts a column to its storage type.

    Decimals are rounded half away from zero, integers are truncated toward zero, and values that
    overflow become null. Other columns are left unchanged.
    """
    return (
        f"try_cast({column} AS {TRANSACTION_TYPES[column]})"
        if column in NARROWED_COLUMNS
        else column
    )


def audit_supplied_measures(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return supplied taxes, closing balances and points that differ from their formula by more than 0.01.

    Each value is compared with what would be imputed if only that value were missing, so an incorrect
    tax is not also reported as an incorrect balance. The numeric columns of ``df`` must be parsed.
    """
    comparisons = ", ".join(
        f"struct('{column}' AS measure, {column} AS supplied, {_cast_exact(formula)} AS expected)"
        for column, formula in build_imputation_exprs(rules).items()
    )
    comparison_df = df.selectExpr(
        "id_registro",
        f"inline(if(monto_transaccion IS NULL, NULL, array({comparisons})))",
    )
    return derive_columns(
        comparison_df, difference="cast(supplied - expected AS decimal(38,6))"
    ).where("abs(difference) > 0.01")
