from shoptrail.operators.catalog import deduplicate_by_sku
from shoptrail.sources.catalog_file import read_catalog_file
from tests.support import assert_rows_equal

CATALOG_CSV = """\
section,price,sku,brand,terms,name,currency
MAN,19.95,007,x,coats,"Coat, ""long""
and warm",USD
MAN,n/a,008,x,,back\\slash,USD
WOMAN,1,007,x,bags,Listed again,EUR
"""


def test_reads_columns_by_name_and_keeps_first_row_per_sku(spark, tmp_path):
    (file := tmp_path / "catalog.csv").write_text(CATALOG_CSV)
    assert_rows_equal(
        deduplicate_by_sku(read_catalog_file(spark, str(file))),
        [
            ("007", 'Coat, "long"\nand warm', 19.95, "coats", "USD", "MAN"),
            ("008", "back\\slash", None, None, "USD", "MAN"),
        ],
    )
