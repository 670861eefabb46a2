"""Weekly, product and customer reports built on the models.

A ``lines`` argument is the stored order line fact table or its equivalent from ``Relations.lines``.
"""
