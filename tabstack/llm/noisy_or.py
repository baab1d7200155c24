"""Fit a noisy-or model for multiple-instance learning, where only the bags are labelled.

An instance is positive with probability sigmoid(z), where z is a bias plus its feature weights. A
bag is positive if any of its instances is, so it is negative with probability exp(-hazard), where
the hazard is the sum of softplus(z) over its instances. Each bag has one additional term, the leak,
which accounts for positive labels that no instance explains.

A single high-confidence instance would fully explain a positive bag, leaving no gradient for its
other positive instances. Training therefore assumes that instances with features in a positive bag
are subject to dropout. Each one then raises the label's likelihood and must score independently.
"""

from typing import NamedTuple

import numpy as np

_N_STEPS = 300
_INSTANCE_KEEP_PROBABILITY = 0.5
_FIRST_STEP, _LONGEST_STEP = 0.1, 0.5
_LEAST_LOGIT, _FIRST_LEAK = -20.0, -6.0


class Bags(NamedTuple):
    """Labelled bags in sparse form. Instances without features are stored only as a count."""

    label: np.ndarray
    n_featureless: np.ndarray
    bag_of_instance: np.ndarray
    instance_of_entry: np.ndarray
    feature_of_entry: np.ndarray


class NoisyOr(NamedTuple):
    leak: float
    bias: float
    weights: np.ndarray

    def instance_hazards(
        self, instance_ids: np.ndarray, feature_ids: np.ndarray, n: int
    ) -> np.ndarray:
        """Compute the hazards of ``n`` instances from distinct (instance, feature) pairs."""
        return hazard(
            self.bias + np.bincount(instance_ids, self.weights[feature_ids], n)
        )

    def bag_hazards(
        self, bag_ids: np.ndarray, instance_hazards: np.ndarray, n: int
    ) -> np.ndarray:
        return hazard(self.leak) + np.bincount(bag_ids, instance_hazards, n)


def hazard(logit: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logit)


def chance(total_hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-total_hazard)


def fit_noisy_or(
    bags: Bags, initial_weights: np.ndarray, penalties: np.ndarray
) -> NoisyOr:
    """Minimize the log loss with per-weight L1 penalties, keeping the weights non-negative.

    Gradient magnitudes differ widely between rare and common features, so this uses Rprop: each
    update uses only the sign of the gradient, with a step size that grows until the sign flips.
    """
    n_instances = bags.n_featureless.sum() + len(bags.bag_of_instance)
    initial_bias = np.log((bags.label.sum() + 0.5) / (n_instances + 1)) - 1
    params = np.append([_FIRST_LEAK, initial_bias], initial_weights)
    lower_bounds = np.append(
        [_LEAST_LOGIT, _LEAST_LOGIT], np.zeros(len(initial_weights))
    )
    step = np.full(len(params), _FIRST_STEP)
    direction = np.zeros(len(params))
    for _ in range(_N_STEPS):
        gradient = log_loss_gradient(
            NoisyOr(*params[:2], params[2:]), bags, _INSTANCE_KEEP_PROBABILITY
        )
        gradient[2:] += penalties
        sign_product = np.sign(gradient) * direction
        step = np.minimum(
            step * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            _LONGEST_STEP,
        )
        direction = np.where(sign_product < 0, 0, np.sign(gradient))
        params = np.maximum(params - direction * step, lower_bounds)
    return NoisyOr(*params[:2].tolist(), params[2:])


def log_loss_gradient(model: NoisyOr, bags: Bags, keep_prob: float) -> np.ndarray:
    """Return the gradient of the total log loss with respect to the leak, bias and weights.

    In a positive bag, each instance with features is kept with probability ``keep_prob``.
    """
    entries = bags.instance_of_entry, bags.feature_of_entry
    hazards = model.instance_hazards(*entries, len(bags.bag_of_instance))
    featureless_hazard = hazard(model.bias)
    in_positive_bag = bags.label[bags.bag_of_instance]
    inactive_prob = 1 - keep_prob * chance(hazards)
    effective_hazards = np.where(in_positive_bag, -np.log(inactive_prob), hazards)
    bag_hazards = model.bag_hazards(
        bags.bag_of_instance, effective_hazards, len(bags.label)
    )
    bag_hazards += bags.n_featureless * featureless_hazard

    # The derivative of softplus(z) is sigmoid(z), which equals chance(hazard(z)).
    grad_bag = np.where(bags.label, -np.exp(-bag_hazards) / chance(bag_hazards), 1.0)
    dropout_factor = np.where(
        in_positive_bag, keep_prob * np.exp(-hazards) / inactive_prob, 1.0
    )
    grad_logits = grad_bag[bags.bag_of_instance] * dropout_factor * chance(hazards)
    grad_leak = grad_bag.sum() * chance(hazard(model.leak))
    grad_bias = grad_logits.sum() + (grad_bag * bags.n_featureless).sum() * chance(
        featureless_hazard
    )
    grad_weights = np.bincount(entries[1], grad_logits[entries[0]], len(model.weights))
    return np.append([grad_leak, grad_bias], grad_weights)
