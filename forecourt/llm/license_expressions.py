"""SPDX licence expressions such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND CC-BY-4.0``."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN = re.compile(r"(?P<name>[a-z0-9]+(?:[.:-]+[a-z0-9]+)*\+?)|\S")


def to_postfix(line: str) -> list[str]:
    """Convert the longest valid expression at the start of ``line`` to lower-case postfix tokens.

    Uses Dijkstra's shunting-yard algorithm. Trailing text, such as a comment terminator, is ignored.
    Returns an empty list if the line does not start with a valid expression.
    """
    output, operator_stack = [], []
    depth, expects_operand = 0, True
    last_valid_state = (0, ())
    for match in _TOKEN.finditer(line.lower()):
        token = match[0]
        if expects_operand and token == "(" and operator_stack[-1:] != ["with"]:
            operator_stack.append(token)
            depth += 1
        elif expects_operand and match["name"] and token not in PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
        if not expects_operand and not depth:
            last_valid_state = (len(output), tuple(operator_stack))
    output_length, pending_operators = last_valid_state
    return [*output[:output_length], *reversed(pending_operators)]


def evaluate_postfix(
    postfix: Sequence[str], score_license: Callable[[str], float]
) -> tuple[float, set[str]]:
    """Return an expression's permissiveness score, from 0 to 1, and the licences it references.

    ``or`` offers a choice, so it takes the higher score. ``and`` requires both licences, so it takes the
    lower one. A ``with`` exception only adds permissions, so it moves the score a quarter of the way to 1.
    """
    stack = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append((score_license(token), {token}))
            continue
        (right_score, right_names), (left_score, names) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left_score + (1 - left_score) / 4, names))
        else:
            names |= right_names
            stack.append(
                (
                    (
                        max(left_score, right_score)
                        if token == "or"
                        else min(left_score, right_score)
                    ),
                    names,
                )
            )
    return stack.pop()
