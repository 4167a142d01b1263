"""Linear assignment: the optimal one-to-one matching of a square matrix's rows to its columns."""

import numpy as np


def solve_assignment(gains: np.ndarray) -> np.ndarray:
    """Return the column assigned to each row, maximizing the sum of the integer gains.

    Ties are broken lexicographically: row 0 gets the lowest possible column, then row 1, and so on.
    """
    row_to_col, slack = _hungarian(-gains.astype(np.int64))
    # An assignment is optimal if and only if it uses only zero-slack cells.
    for row in range(len(gains)):
        _move_to_lowest_column(row, row_to_col, slack)
    return row_to_col


def _hungarian(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a min-cost assignment and cell slacks, via shortest augmenting paths (Kuhn, 1955)."""
    size = len(costs)
    slack = costs - costs.min(axis=1, keepdims=True)
    row_to_col, col_to_row = np.full((2, size), -1)
    for new_row in range(size):
        distance = slack[new_row].copy()
        predecessor = np.full(size, new_row)
        unvisited = np.ones(size, bool)
        while True:
            min_distance = distance[unvisited].min()
            nearest = np.flatnonzero(unvisited & (distance == min_distance))
            column = nearest[col_to_row[nearest].argmin()]
            if col_to_row[column] < 0:
                break
            unvisited[column] = False
            new_distance = min_distance + slack[col_to_row[column]]
            predecessor[new_distance < distance] = col_to_row[column]
            distance = np.minimum(distance, new_distance)

        visited_cols = np.flatnonzero(~unvisited)
        slack[:, visited_cols] += min_distance - distance[visited_cols]
        slack[col_to_row[visited_cols]] -= min_distance - distance[visited_cols, None]
        slack[new_row] -= min_distance
        while column >= 0:
            row = col_to_row[column] = predecessor[column]
            row_to_col[row], column = column, row_to_col[row]
    return row_to_col, slack


def _move_to_lowest_column(row: int, row_to_col: np.ndarray, slack: np.ndarray) -> None:
    """Reassign a row to the lowest column that later rows can free without losing optimality."""
    candidates = np.flatnonzero(slack[row, : row_to_col[row]] == 0)
    if not np.isin(candidates, row_to_col[row:]).any():
        return
    # Map each column that can be freed to its current row and that row's new column.
    moves = {row_to_col[row]: None}
    queue, unvisited_rows = [row_to_col[row]], np.arange(row + 1, len(slack))
    for column in queue:
        is_tight = slack[unvisited_rows, column] == 0
        moves |= {
            row_to_col[other]: (other, column) for other in unvisited_rows[is_tight]
        }
        queue.extend(row_to_col[unvisited_rows[is_tight]])
        unvisited_rows = unvisited_rows[~is_tight]
    move = row, next(
        (column for column in candidates if column in moves), row_to_col[row]
    )
    while move:
        moved_row, column = move
        row_to_col[moved_row], move = column, moves[column]
