"""Reference hierarchical Pitman-Yor bigram model, trained by sequential Gibbs sampling.

Stores every Chinese restaurant process table explicitly and resamples one customer (token) at a time.
"""

import math
import random
from collections import defaultdict
from itertools import pairwise

STRENGTHS = [2.0**exponent for exponent in range(-2, 26)]


class Uniform:
    def __init__(self, size):
        self.size = size

    def probability(self, word):
        return 1 / self.size

    def seat(self, word):
        pass

    def unseat(self, word):
        pass


class Restaurant:
    def __init__(self, parent, discount, strength, rng):
        self.parent = parent
        self.discount = discount
        self.strength = strength
        self.draw = rng
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def opening(self, word):
        return (self.strength + self.discount * self.tables) * self.parent.probability(
            word
        )

    def probability(self, word):
        sizes = self.sizes[word]
        return (sum(sizes) - self.discount * len(sizes) + self.opening(word)) / (
            self.strength + self.customers
        )

    def seat(self, word):
        sizes = self.sizes[word]
        weights = [*(size - self.discount for size in sizes), self.opening(word)]
        (table,) = self.draw.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            self.tables += 1
            self.parent.seat(word)
        sizes[table] += 1
        self.customers += 1

    def unseat(self, word):
        sizes = self.sizes[word]
        (table,) = self.draw.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.customers -= 1
        if not sizes[table]:
            del sizes[table]
            self.tables -= 1
            self.parent.unseat(word)

    def log_likelihood(self, strength):
        new_table_term = sum(
            math.log(strength + self.discount * table) for table in range(self.tables)
        )
        return (
            new_table_term
            - math.lgamma(strength + self.customers)
            + math.lgamma(strength)
        )


def compute_pitman_yor_scores(
    rows, is_training, discount=0.75, strength=10.0, burn_in=20, samples=20
):
    """Return each text's log10 probability by ID, training on the rows whose ID satisfies ``is_training``."""
    rng = random.Random(0)
    bigrams = {
        doc_id: list(pairwise([None, *text.lower().split(), None]))
        for doc_id, text in rows
    }
    training_bigrams = [
        bigram
        for doc_id, pairs in bigrams.items()
        if is_training(doc_id)
        for bigram in pairs
    ]
    parent = Restaurant(
        Uniform(len({word for _, word in training_bigrams}) + 1),
        discount,
        strength,
        rng,
    )
    prob_sums = {bigram: 0.0 for pairs in bigrams.values() for bigram in pairs}
    restaurants = {
        context: Restaurant(parent, discount, strength, rng) for context, _ in prob_sums
    }
    for context, word in training_bigrams:
        restaurants[context].seat(word)
    for sweep in range(burn_in + samples):
        for context, word in training_bigrams:
            restaurants[context].unseat(word)
            restaurants[context].seat(word)
        log_likelihoods = [
            sum(r.log_likelihood(value) for r in restaurants.values())
            for value in STRENGTHS
        ]
        (sampled_strength,) = rng.choices(
            STRENGTHS, [math.exp(ll - max(log_likelihoods)) for ll in log_likelihoods]
        )
        for restaurant in restaurants.values():
            restaurant.strength = sampled_strength
        for context, word in prob_sums if sweep >= burn_in else ():
            prob_sums[context, word] += restaurants[context].probability(word)
    return {
        doc_id: sum(math.log10(prob_sums[pair] / samples) for pair in pairs)
        for doc_id, pairs in bigrams.items()
    }
