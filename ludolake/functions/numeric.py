"""Numeric expressions: money, ratings, logs and the inverse normal distribution.

The inverse normal CDF is Wichura's algorithm AS 241 (PPND16, 1988), written
once as coefficient tables and evaluated either as a Spark column expression
(for per-row quantiles) or in Python (for a handful of scalars).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.common import col_of

# AS 241 rational-approximation coefficients, lowest order first.
# Central region |p - 0.5| <= 0.425: numerator A, denominator B.
AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
           1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
           3.3430575583588128105e4, 2.5090809287301226727e3]
AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
           2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
           5.2264952788528545610e3]
# Intermediate tail, r = sqrt(-log(min(p, 1-p))) - 1.6 with r <= 5: C over D.
AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
           3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
           2.27238449892691845833e-2, 7.74545014278341407640e-4]
AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
           1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
           1.05075007164441684324e-9]
# Far tail, r - 5 for r > 5: E over F.
AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
           2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
           2.71155556874348757815e-5, 2.01033439929228813265e-7]
AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
           7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
           2.04426310338993978564e-15]


def _horner(coefs, x):
    acc = coefs[-1]
    for c in reversed(coefs[:-1]):
        acc = acc * x + c
    return acc


def norm_ppf(p: float) -> float:
    """Standard normal quantile of ``p`` (0 < p < 1), AS 241."""
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _horner(AS241_A, r) / _horner(AS241_B, r)
    r = math.sqrt(-math.log(min(p, 1.0 - p)))
    if r <= 5.0:
        r -= 1.6
        x = _horner(AS241_C, r) / _horner(AS241_D, r)
    else:
        r -= 5.0
        x = _horner(AS241_E, r) / _horner(AS241_F, r)
    return -x if q < 0 else x


def norm_ppf_col(p) -> Column:
    """Standard normal quantile as a column expression; null outside (0, 1)."""
    p = col_of(p)
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _horner([F.lit(c) for c in AS241_A], r_central) / _horner([F.lit(c) for c in AS241_B], r_central)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    r1 = r - F.lit(1.6)
    mid = _horner([F.lit(c) for c in AS241_C], r1) / _horner([F.lit(c) for c in AS241_D], r1)
    r2 = r - F.lit(5.0)
    far = _horner([F.lit(c) for c in AS241_E], r2) / _horner([F.lit(c) for c in AS241_F], r2)
    tail = F.when(r <= 5.0, mid).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    value = F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail)
    return F.when((p > 0) & (p < 1), value)


def norm_sf(z: float) -> float:
    """Upper tail probability of the standard normal distribution."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided tail probability of Student's t with ``dof`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def cents_to_units(c) -> Column:
    """A price in cents as a double in currency units."""
    return col_of(c) / F.lit(100.0)


def parse_number(c) -> Column:
    """Remove thousands separators and percent signs, then cast to double (null if not a number)."""
    return F.regexp_replace(col_of(c), "[,%]", "").try_cast("double")


def split_ratings(total, percent) -> list[Column]:
    """Positive and negative review counts from a total and a positive share, unrounded."""
    t, p = col_of(total), col_of(percent)
    return [(p / F.lit(100.0) * t).alias("pos_ratings"),
            ((F.lit(100.0) - p) / F.lit(100.0) * t).alias("neg_ratings")]


def log_of_truncated(c) -> Column:
    """Natural log of the value truncated toward zero; null when the truncation is not positive."""
    whole = col_of(c).cast("bigint")
    return F.when(whole > 0, F.log(whole.cast("double")))
