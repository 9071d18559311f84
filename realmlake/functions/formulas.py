"""Translate admin-configured level formulas, such as ``if(level < 10, level * 2, 5 + level ^ 2)``, to SQL.

Formulas are parsed with Python's ``ast`` module and never executed. Only arithmetic is translated.
"""

import ast
import re

from realmlake.functions.columns import literal

_TOKEN_PATTERN = re.compile(r"[0-9]+\.?[0-9]*|\.[0-9]+|level|if|<=|>=|==|[-+*/^(),<>]")
_TOKEN_TO_PYTHON = {"^": "**", "if": "choose"}
_OPERATORS = {
    ast.Add: "({0} + {1})",
    ast.Sub: "({0} - {1})",
    ast.Mult: "({0} * {1})",
    ast.Div: "try_divide({0}, {1})",
    ast.Pow: "pow({0}, {1})",
    ast.USub: "(- {0})",
    ast.UAdd: "{0}",
}
_COMPARISONS = {ast.Lt: "<", ast.LtE: "<=", ast.Gt: ">", ast.GtE: ">=", ast.Eq: "="}


def formula_to_sql(formula: str, level: str) -> str | None:
    """Translate a formula to a SQL expression of type double, or return None if its syntax is unsupported.

    Division by zero evaluates to null.
    """
    text = "".join(formula.split())
    tokens = _TOKEN_PATTERN.findall(text)
    if "".join(tokens) != text or ",)" in text:
        return None
    py_tokens = (
        (
            f"'{token}'"
            if token.strip(".")[:1].isdigit()
            else _TOKEN_TO_PYTHON.get(token, token)
        )
        for token in tokens
    )
    try:
        return _node_to_sql(ast.parse(" ".join(py_tokens), mode="eval").body, level)
    except (SyntaxError, ValueError, RecursionError):
        return None


def _node_to_sql(node: ast.expr, level: str) -> str:
    match node:
        case ast.Constant(number):
            return literal(float(number))
        case ast.Name("level"):
            return f"double({level})"
        case ast.UnaryOp(op, operand):
            return _OPERATORS[type(op)].format(_node_to_sql(operand, level))
        case ast.BinOp(left, op, right):
            return _OPERATORS[type(op)].format(
                _node_to_sql(left, level), _node_to_sql(right, level)
            )
        case ast.Call(
            ast.Name("choose"), [ast.Compare(left, [op], [right]), then, otherwise], []
        ):
            condition = f"{_node_to_sql(left, level)} {_COMPARISONS[type(op)]} {_node_to_sql(right, level)}"
            return f"CASE {condition} WHEN true THEN {_node_to_sql(then, level)} WHEN false THEN {_node_to_sql(otherwise, level)} END"
    raise ValueError("not a term")
