"""Pure-Python reference for conversation repair: tries every edit at every position and compares full edit scripts."""

import re
from functools import cache
from hashlib import sha256
from itertools import pairwise


def classify_faults(rows):
    """Yield the fault type of each ``(role, text)`` row, or None if it has no fault."""
    for position, (role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in rows[:position]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def find_min_cost_repair(rows):
    """Return the cost, edit script (audit) and repaired ``(role, text)`` rows of the minimum-cost repair."""
    faults = list(classify_faults(rows))

    @cache
    def repair_suffix(position, role_sequence, consecutive_inserts):
        if not re.fullmatch("s?(ua)*u?", role_sequence):
            return None
        candidates = []

        def try_edit(edit, cost, row=None):
            next_sequence = (
                role_sequence + (row[0][:1] or "?" if row else "")
            ).replace("uaua", "ua")
            suffix = repair_suffix(
                position + (edit != "I"),
                next_sequence,
                consecutive_inserts + 1 if edit == "I" else 0,
            )
            if suffix:
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], (row,) * bool(row) + suffix[2])
                )

        for role in ("user", "assistant") if consecutive_inserts < 3 else ():
            try_edit("I", 3, (role, ""))
        if position < len(rows):
            try_edit("D", 4)
        elif re.fullmatch("(s?(ua)+)?", role_sequence):
            candidates.append((0, "", ()))
        if position < len(rows) and faults[position] not in ("blank", "duplicate"):
            truncation_penalty = 3 * (faults[position] == "truncated")
            try_edit("K", truncation_penalty, rows[position])
            for role in ("user", "assistant"):
                try_edit("R", 3 + truncation_penalty, (role, rows[position][1]))
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def sort_turns(turns):
    """Sort one conversation's ``(turn, role, text)`` rows, nulls first, and return the ``(role, text)`` pairs."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in turns
    )
    return [row[2:] for row in sorted_rows]


def summarize_conversation(turns):
    rows = sort_turns(turns)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, edit_script, repaired_rows = find_min_cost_repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(list(classify_faults(rows)).count, ("blank", "duplicate", "truncated")),
        sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(rows)
        ),
        cost,
        edit_script,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired_rows).encode()
        ).hexdigest(),
    )
