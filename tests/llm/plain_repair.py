"""Reference implementation of conversation repair and error counts, using a search over all edit scripts."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise

from tablesync.llm.turn_edits import EditCosts
from tests.brute_force.tables import group_by


def find_turn_errors(turns) -> list[str | None]:
    def classify_turn(index: int) -> str | None:
        text = turns[index][2].rstrip(" \t\n\v\f\r")
        if not text:
            return "blank"
        if any(turn[1:] == turns[index][1:] for turn in turns[:index]):
            return "duplicate"
        return None if text[-1] in ".!?" else "truncated"

    return list(map(classify_turn, range(len(turns))))


def find_min_cost_edits(turns, costs: EditCosts) -> tuple[int, str, tuple]:
    """Return the cost, audit string and messages of the cheapest edit script.

    Scripts are explored in (cost, audit) order. Only the first to reach each (turn, previous role) state is expanded.
    """
    errors = find_turn_errors(turns)
    visited = {}
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, index, role_codes, messages = heapq.heappop(queue)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, messages
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or visited.setdefault((index, role_codes[-1:]), audit) != audit
        ):
            continue
        edits = [
            (costs.insert, "I", 0, ((role, ""),)) for role in ("user", "assistant")
        ]
        if index < len(turns):
            edits.append((costs.delete, "D", 1, ()))
        if index < len(turns) and errors[index] in (None, "truncated"):
            (_, original_role, text), penalty = turns[index], costs.truncated * bool(
                errors[index]
            )
            edits.append((penalty, "K", 1, ((original_role, text),)))
            edits += [
                (penalty + costs.rerole, "R", 1, ((role, text),))
                for role in ("user", "assistant")
            ]
        for edit_cost, op, step, added in edits:
            new_codes = "".join(role[:1] or "?" for role, _ in added)
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op,
                    index + step,
                    role_codes + new_codes,
                    messages + added,
                ),
            )


def build_report(turns, costs: EditCosts = EditCosts()) -> tuple:
    """Summarize one conversation's (turn, role, text) rows.

    Return (gaps, blank, duplicate, truncated, illegal, cost, audit, digest).
    """
    turns = [(turn_number, role or "", text or "") for turn_number, role, text in turns]
    turns.sort(key=lambda turn: (turn[0] is not None, turn))
    turn_numbers = {turn[0] for turn in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    cost, audit, messages = find_min_cost_edits(turns, costs)
    digest = sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    return (
        gaps,
        *map(find_turn_errors(turns).count, ["blank", "duplicate", "truncated"]),
        illegal,
        cost,
        audit,
        digest,
    )


def build_reports(rows, costs: EditCosts = EditCosts()) -> list[tuple]:
    return [
        (conv_id, *build_report([row[1:] for row in conv_rows], costs))
        for conv_id, conv_rows in group_by(rows, lambda row: row[0]).items()
    ]
