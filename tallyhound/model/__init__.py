"""The binomial N-mixture model of abundance under imperfect detection (Royle 2004).

For a site or area i with standardised human population z, and a provider j::

    count[i, j] ~ Binomial(N[i], p[i, j])     logit p[i, j] = intercept[j] + slope[j] * z[i]
    N[i] ~ Poisson(rate[i])                   log rate[i] ~ Normal(mean, sd)

Sites are conditionally independent given the provider effects and ``sd``. Instead of running sequential MCMC,
each site's N and rate are marginalised out within the site's partition, and Spark sums the results.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
