"""Digests of licenses too long to embed, computed from their published texts by ``licenses.license_digests``."""

from obscube.llm.known_licenses import COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN

# Maps (identifier, category, canonical prefix) to the length and SHA-256 of each common variant. The first is the full
# text. The others end after the terms, with or without the closing line, or have no mid-sentence section number at
# the start of a line. Regenerate these if the canonical form changes; a test catches stale digests.
_LICENSE_VARIANTS = {
    ("Apache-2.0", PERMISSIVE, "apachelicenseversion20january200"): {
        8275: "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
        7430: "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
        7407: "0828cb31b87462656bc37a62b079fb7d5dd4b21049f02202c528bc5ac5c882b6",
    },
    ("Artistic-1.0-Perl", PERMISSIVE, "theartisticlicensepreambletheint"): {
        4832: "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    },
    ("CC0-1.0", PUBLIC_DOMAIN, "creativecommonslegalcodecc010uni"): {
        5600: "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a",
    },
    ("GFDL-1.2-only", COPYLEFT, "gnufreedocumentationlicenseversi"): {
        16237: "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    },
    ("GFDL-1.3-only", COPYLEFT, "gnufreedocumentationlicenseversi"): {
        18252: "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    },
    ("GPL-1.0-only", COPYLEFT, "gnugeneralpubliclicenseversion1f"): {
        9587: "3cf454a8159d839137ef81c4c94abb62958f37ce2c3ca1d517c98fc5381fd1e2",
        7711: "396964c0fcb77a8ba2552510b96bede29bc7e8905ff4c079a45653c1fb73a44c",
        7688: "e6e68c0738ef76fde0027044c2bb453f0ed8bcc468461d4a3f7f259a0494abb3",
        9588: "33b2d66156ceffc2edf1da996621d0e156b1ed6977d434115861a9fefd0688a6",
        7712: "ac7b329f1021a81bee9ac9ab9c9a05cd7eb534d9e9836683c503e97fa59903de",
        7689: "9b3bb81209fd42bcca4df1d73b7b7239a23fb559cd281d1b95a2b954b1dc83fc",
    },
    ("GPL-2.0-only", COPYLEFT, "gnugeneralpubliclicenseversion2j"): {
        14026: "2f994927abf760e7bcbfedd31a126ebbb3ad913e3b3442250cd705dd6c37ca30",
        11911: "97f338ac2625a1ded00cd090591f873aab53442c9e758e1c1768d8a8080e355c",
        11888: "aff278d933f27394d66e23415d3cf3aa20938a7ac48a4bdd55a27a6021ad37da",
        14027: "c8f1dfcdc28bf843a0c4c38041916fc30ec0ebb4cebf6031cadb7919ee55a4cb",
        11912: "95db8daca61ef87626d317bbfb12878557e8cda2d4d987d8a8c671939b428c5b",
        11889: "504f7b2e23f8c7176bb1eb4e0f523136b62b71fdfee933b10bdb1ae26b8ce389",
    },
    ("GPL-3.0-only", COPYLEFT, "gnugeneralpubliclicenseversion32"): {
        27678: "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        25685: "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
        25662: "f180150656555c7298c0b4d6353e372231e2ef93255a9ee8c45bc0b42e64d93a",
        27680: "b2542080f4f3d3293f127077bff093a2203ddbc179d63b7753c208d5fe3ff4e5",
        25687: "19aa10b9f7a6765ae376d735e1e04e3bfb4203f891622d76cfb5b77dc89577e1",
        25664: "f764999e370356e611f9b868fb11ed68950d36e31eeeefe286cf62027be35fec",
    },
    ("LGPL-2.0-only", COPYLEFT, "gnulibrarygeneralpubliclicenseve"): {
        19803: "2fccda1c18d04fe0d2dd23617ac21d627ef44b3841d84ac1c4e0e937caf6dc1c",
        18333: "b99ba550eb289d2a56370cf12274dd78319e7210f4ea5111c6d8bbcf8126f382",
        18310: "f1b1973c1e4c33d811ef97635971b408f74ac43021b0848895cacf576656be81",
    },
    ("LGPL-2.1-only", COPYLEFT, "gnulessergeneralpubliclicensever"): {
        20688: "e15d283c24fb5f83e38b499f55a92d1a150361620653e599c4ed39f1d4835489",
        19220: "a0d5952c8bff67050cbee62b351f964a55d84e08795e70feb1d733aabf9f94e4",
        19197: "7278255499f88a0f5045acee96b4cc916a2967a4d21a9486dd2160227f095405",
    },
    ("LGPL-3.0-only", COPYLEFT, "gnulessergeneralpubliclicensever"): {
        5854: "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    },
    ("MPL-1.1", COPYLEFT, "mozillapubliclicenseversion11def"): {
        18650: "4f5b1f698b043ceeef2571345293dbfb84bd53d5d3ce0401781310653bc7d08c",
    },
    ("MPL-2.0", COPYLEFT, "mozillapubliclicenseversion20def"): {
        11897: "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
    },
}

FULL_TEXT_DIGESTS = [
    (*license, length, digest)
    for license, variants in _LICENSE_VARIANTS.items()
    for length, digest in variants.items()
]
