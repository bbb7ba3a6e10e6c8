"""The skew path of the pair joins gives the same rows as the plain path.

With a cell size of two rows nearly every key is hot and spread over a grid of tasks, so
these runs exercise the grid on the odd sample tables.
"""

import pytest
from procnet.operators import links as link_ops
from procnet.operators import pairs as pair_ops
from procnet.plans import jobs
from tests.conftest import data_root
from tests.frames import rows_of_spark


def same_rows(a, b):
    return rows_of_spark(a, a.columns) == rows_of_spark(b, a.columns)


@pytest.fixture(scope="module")
def ctx(spark):
    return jobs.AuditContext(spark, f"{data_root()}/odd")


def test_address_and_partner_links(ctx):
    assert same_rows(link_ops.same_address_links(ctx.suppliers, cell_rows=2),
                     link_ops.same_address_links(ctx.suppliers))
    with_ids = ctx.suppliers_with_tax_ids()
    assert same_rows(link_ops.shared_partner_links(with_ids, ctx.partners, cell_rows=2),
                     link_ops.shared_partner_links(with_ids, ctx.partners))
    assert same_rows(link_ops.near_address_links(ctx.suppliers, ctx.tax_ids, ctx.registry, cell_rows=2),
                     link_ops.near_address_links(ctx.suppliers, ctx.tax_ids, ctx.registry))


def test_contract_pairs(ctx):
    keys = ["agency_id", "supplier_id"]
    assert same_rows(pair_ops.close_pairs(ctx.contracts, keys, cell_rows=2),
                     pair_ops.close_pairs(ctx.contracts, keys))
    assert same_rows(pair_ops.linked_split_purchases(ctx.contracts, ctx.all_links, cell_rows=2),
                     pair_ops.linked_split_purchases(ctx.contracts, ctx.all_links))
