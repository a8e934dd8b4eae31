"""DataFrame transformations.

The modules at this level are generic building blocks that avoid task skew from hot keys. The subpackages
contain each department's business logic: ``dividends``, ``walkins``, ``telephony`` and ``intake``.
"""
