-- Files that land in name order leave the same warehouse as one load of all of them.
$warehouse_load
