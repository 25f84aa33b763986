"""Reference implementations of the jobs that cover both PostgreSQL and MySQL."""

from collections import Counter

from tests.brute_force import mysql, postgres, tables


def schema_snapshot(folder):
    for db_kind, schema in (("postgres", "shop"), ("mysql", "fleet")):
        for table in tables.select_tables(folder, db_kind, schema):
            images = [row.image for row in tables.snapshot(folder, db_kind, [table])]
            for column in tables.catalog(folder, db_kind)[table]:
                name, parser = column.column_name, tables.PARSERS.get(
                    column.data_type, str
                )
                if (
                    column.data_type in ("numeric", "decimal")
                    and (column.num_precision or 0) <= 38
                ):
                    parser = tables.decimal_parser(
                        column.num_precision or 38, column.num_scale or 9
                    )
                null_count = sum(image[name] is None for image in images)
                invalid_count = (
                    sum(
                        tables.parse_cell(image, name, parser) is None
                        for image in images
                    )
                    - null_count
                )
                yield db_kind, table[1], name, column.column_no, column.key_no, len(
                    images
                ), null_count, invalid_count


def route_tables(folder):
    for db_kind, changes in (
        ("postgres", postgres.committed_changes(folder)),
        ("mysql", mysql.changes(folder)),
    ):
        for table, group in tables.group_by(
            changes, lambda change: change.table
        ).items():
            if None not in table:
                ops = Counter(change.op for change in group)
                names = {name for change in group for name in change.names}
                key = ",".join(tables.key_columns(folder, db_kind, table)) or None
                yield db_kind, *table, ops["I"], ops["U"], ops["D"], len(names), key


def schema_drift(folder):
    schemas = [
        (
            ("postgres", *frame.message.table),
            frame.seq,
            {name: dtype for _, name, *dtype in frame.message.columns},
        )
        for frame in postgres.frames(folder)
        if frame.tag == "R"
    ]
    for event in mysql.described(folder):
        columns = {name: dtype for name, *dtype in map(dict.values, event.column_defs)}
        schemas.append(
            (("mysql", event.schema_name, event.table_name), event.lsn, columns)
        )
    latest_schemas = {}
    for table, position, current in schemas:
        version, previous = latest_schemas.get(table, (0, {}))
        if version == 0 or current != previous:
            latest_schemas[table] = version + 1, current
            retyped = {
                name
                for name in current.keys() & previous.keys()
                if current[name] != previous[name]
            }
            diffs = (
                ",".join(sorted(names))
                for names in (
                    current.keys() - previous,
                    previous.keys() - current,
                    retyped,
                )
            )
            yield *table, version + 1, position, len(current), *diffs


def log_high_water(folder):
    if commit_lsns := [
        frame.commit_lsn for frame in postgres.frames(folder) if frame.fate == "counted"
    ]:
        yield "postgres", max(
            commit_lsns
        ), f"{max(commit_lsns) >> 32:X}/{max(commit_lsns) % 2**32:08X}"
    for last_event in mysql.events(folder)[-1:]:
        yield "mysql", last_event.lsn, f"{last_event.log_file}:{last_event.log_pos}"
