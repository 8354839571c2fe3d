from mutewire.llm import licences


def test_known_texts_in_other_spellings(spark, make_docs):
    texts = {p.stem: p.read_text() for p in licences.TEXTS.glob("*.txt")}
    rows = [(i, text, name, None) for i, (name, text) in enumerate(sorted(texts.items()))]
    mit = texts["MIT"]
    rows += [
        (20, "MIT-like header\n" + mit, None, None),
        (21, "Copyright (c) 2020 Some Body\nAll rights reserved.\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace(" OR ", "\n  or "), "MIT", None),
        (22, texts["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "- ").replace('"', "''"), "BSD-3-Clause", None),
        (23, mit.replace("free of charge", "for a fee"), None, None),
        (24, mit[:-200], None, None),
    ]
    found = {r.doc_id: r for r in licences.scan_licences(make_docs(rows), licences.known_licences(spark)).collect()}
    assert {i: found[i].licence for i, *_ in rows} == {i: name for i, _, name, _ in rows}


def test_usual_files_with_titles(spark, make_docs):
    owner = "Copyright (c) 2020, Some Body"
    titled = [
        (f"MIT License\n\n{owner}\n\n", "MIT"),
        (f"# The MIT License (MIT)\n\n{owner}\n\n", "MIT"),
        (f"{owner}\n\nLicence\n=======\nThe MIT Licence\n---\n", "MIT"),
        (f"ISC License\n\n{owner}\n\n", "ISC"),
        (f"BSD 2-Clause License\n\n{owner}\nAll rights reserved.\n\n", "BSD-2-Clause"),
        (f"BSD 3-Clause License\n\n{owner}\n\n", "BSD-3-Clause"),
        (f"BSD Zero Clause License\n\n{owner}\n\n", "0BSD"),
        (f"zlib License\n\n{owner}\n\n", "Zlib"),
    ]
    rows = [(i, head + (licences.TEXTS / f"{name}.txt").read_text(), name, None) for i, (head, name) in enumerate(titled)]
    rows += [(50, "MIT License", None, None), (51, "MIT License for friends only\n" + (licences.TEXTS / "MIT.txt").read_text(), None, None)]
    found = {r.doc_id: r.licence for r in licences.scan_licences(make_docs(rows), licences.known_licences(spark)).collect()}
    assert found == {i: name for i, _, name, _ in rows}


def test_long_licences(spark, make_docs):
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    rows = [(i, (licences.TEXTS / f"{name}.txt").read_text(), name, None) for i, name in enumerate(names)]
    apache, gpl = rows[0][1], rows[2][1]
    rows += [
        (20, apache.replace("[yyyy] [name of copyright owner]", "2020 Some Body"), "Apache-2.0", None),
        (21, apache[: apache.index("   APPENDIX")], "Apache-2.0", None),
        (22, gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"), "GPL-2.0-only", None),
        (23, apache[: len(apache) // 2], None, None),
        (24, apache + gpl, None, None),
    ]
    found = {r.doc_id: r.licence for r in licences.scan_licences(make_docs(rows), licences.known_licences(spark)).collect()}
    assert found == {i: name for i, _, name, _ in rows}


def test_notices_in_lines(make_docs, spark):
    rows = [(1, "some text\nRELEASED under the M.I.T. Licence\nmore\nLicensed under CC BY-NC 4.0.", None, None), (2, "Released under the MIT License.", None, None), (3, "It was released under the MIT License.", None, None)]
    found = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(make_docs(rows), licences.known_licences(spark)).collect()}
    assert found == {1: (None, ["CC-BY-NC-4.0", "MIT"]), 2: ("MIT", ["MIT"]), 3: (None, [])}


def test_odd_rows(odd_docs, odd_rows, no_docs, spark):
    rows = licences.scan_licences(odd_docs, licences.known_licences(spark)).collect()
    assert len(rows) == len({d for d, *_ in odd_rows}) and {r.doc_id for r in rows} == {d for d, *_ in odd_rows}
    assert all(r.licence is None and r.notices == [] for r in rows)
    assert licences.scan_licences(no_docs, licences.known_licences(spark)).count() == 0
