"""Brute-force reference implementations of the learners, written for clarity rather than speed."""

import numpy as np


def candidate_splits(x):
    """Yield (feature, threshold, left mask) for each midpoint between adjacent distinct values."""
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            yield feature, threshold, x[:, feature] <= threshold


def tree_outputs(x, depth, merit, leaf, is_allowed, min_gain):
    """Fit one tree and return each row's leaf value. The callbacks take row indices."""
    outputs = np.zeros(len(x))

    def grow_subtree(rows, remaining_depth):
        splits = [
            (rows[is_left], rows[~is_left]) for *_, is_left in candidate_splits(x[rows])
        ]
        splits = [
            split for split in splits if remaining_depth and all(map(is_allowed, split))
        ]
        gains = [merit(left) + merit(right) - merit(rows) for left, right in splits]
        if gains and max(gains) > min_gain:
            for child_rows in splits[int(np.argmax(np.round(gains, 10)))]:
                grow_subtree(child_rows, remaining_depth - 1)
        else:
            outputs[rows] = leaf(rows)

    grow_subtree(np.arange(len(x)), depth)
    return outputs


def gini_nodes(x, y, features, depth, min_rows, node_id=1):
    """Fit a Gini tree and return (ID, row count, positive count, feature, threshold) per node.

    NaN sorts below all other values.
    """
    x, splits = np.where(np.isnan(x), -np.inf, x), []
    for feature, threshold, is_left in (
        candidate_splits(x) if depth and 0 < y.mean() < 1 else ()
    ):
        if min(is_left.sum(), (~is_left).sum()) >= min_rows:
            impurity = sum(mask.mean() * y[mask].var() for mask in (is_left, ~is_left))
            splits.append((impurity, features[feature], threshold, is_left))
    if not splits:
        return [(node_id, len(y), y.sum(), None, None)]
    min_impurity = min(split[0] for split in splits)
    _, feature, threshold, is_left = next(
        split for split in splits if split[0] <= min_impurity + 1e-12
    )
    nodes = [
        (node_id, len(y), y.sum(), feature, threshold if threshold > -np.inf else None)
    ]
    for child_id, mask in enumerate((is_left, ~is_left), 2 * node_id):
        nodes += gini_nodes(x[mask], y[mask], features, depth - 1, min_rows, child_id)
    return nodes


def gradient_boosting(x, y, n_trees, depth, rate, min_rows):
    def fit_next_tree(p):
        return tree_outputs(
            x,
            depth,
            merit=lambda rows: -np.var((y - p)[rows]) * len(rows),
            leaf=lambda rows: (y - p)[rows].sum() / (p * (1 - p))[rows].sum(),
            is_allowed=lambda rows: len(rows) >= min_rows,
            min_gain=1e-12,
        )

    score = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(n_trees):
        score += rate * fit_next_tree(sigmoid(score))
    return score


def newton_boosting(
    x, y, n_trees, depth, rate, l2, min_gain, min_weight, positive_weight=1.0
):
    def fit_next_tree(grad, hess):
        return tree_outputs(
            x,
            depth,
            merit=lambda rows: grad[rows].sum() ** 2 / (hess[rows].sum() + l2),
            leaf=lambda rows: -grad[rows].sum() / (hess[rows].sum() + l2),
            is_allowed=lambda rows: hess[rows].sum() >= min_weight,
            min_gain=min_gain,
        )

    score = np.zeros(len(y))
    weight = np.where(y == 1, positive_weight, 1.0)
    for _ in range(n_trees):
        p = sigmoid(score)
        score += rate * fit_next_tree(weight * (p - y), weight * p * (1 - p))
    return score


def replay_stumps(x, y, features, stumps, rate):
    """Assert that each stump is optimal for its sample weights, and return the summed scores."""
    sign, score = 2 * y - 1, np.zeros(len(y))
    all_splits = list(candidate_splits(x))

    def compute_positive_rate(weight, mask):
        return weight[mask & (y == 1)].sum() / weight[mask].sum()

    def compute_impurity(weight, is_left):
        leaf_stats = [
            (weight[mask].sum(), compute_positive_rate(weight, mask))
            for mask in (is_left, ~is_left)
        ]
        return sum(total * 2 * p * (1 - p) for total, p in leaf_stats)

    for stump in sorted(stumps, key=lambda row: row.round_no):
        weight = np.exp(-rate * sign * score)
        impurities = {
            (f, t): compute_impurity(weight, is_left) for f, t, is_left in all_splits
        }
        feature = features.index(stump.feature)
        assert impurities[feature, stump.threshold] <= min(impurities.values()) * (
            1 + 1e-9
        )
        is_left = x[:, feature] <= stump.threshold
        for mask, leaf_score in (
            (is_left, stump.left_score),
            (~is_left, stump.right_score),
        ):
            p = np.clip(compute_positive_rate(weight, mask), 1e-15, 1 - 1e-15)
            assert np.isclose(leaf_score, np.log(p / (1 - p)) / 2, atol=1e-9)
            score[mask] += leaf_score
        assert np.isclose(
            stump.exp_loss, np.exp(-rate * sign * score).mean(), rtol=1e-9, atol=0
        )
    return score


def svm_objective(x, y, weights, intercept, cost):
    hinge_loss = np.maximum(0, 1 - (2 * y - 1) * (x @ weights + intercept))
    return np.dot(weights, weights) / 2 + cost * hinge_loss.sum()


def svm_lower_bound(x, y, cost, n_steps=20_000):
    """Return a lower bound on the SVM objective: the dual value at a feasible point found by SMO."""
    sign = 2.0 * y - 1
    lower = np.minimum(0, sign * cost)
    upper = np.maximum(0, sign * cost)
    dual = np.zeros(len(y))
    weights = np.zeros(x.shape[1])
    for _ in range(n_steps):
        grad = sign - x @ weights
        i = np.argmax(np.where(dual < upper, grad, -np.inf))
        j = np.argmin(np.where(dual > lower, grad, np.inf))
        if grad[i] - grad[j] < 1e-7:
            break
        curvature = max(np.sum((x[i] - x[j]) ** 2), 1e-12)
        max_step = min(upper[i] - dual[i], dual[j] - lower[j])
        step = min((grad[i] - grad[j]) / curvature, max_step)
        dual[[i, j]] += step, -step
        weights += step * (x[i] - x[j])
    return sign @ dual - weights @ weights / 2


def sigmoid(score):
    return 1 / (1 + np.exp(-score))
